"""Declared schemas.

Raw posts are parsed against a declared, all-nullable schema instead of inferring one
per file: absent fields become typed nulls, a wrongly typed value marks the line
corrupt, and no inference pass is needed over the input.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_POST_DDL = (
    "id bigint, created_at string, text string, source string, lang string, "
    "favorite_count bigint, retweet_count bigint, possibly_sensitive boolean, "
    "extended_tweet struct<full_text:string>, "
    "place struct<full_name:string,name:string,country_code:string,place_type:string>, "
    "user struct<id:bigint,name:string,screen_name:string,location:string,"
    "description:string,verified:boolean,created_at:string,followers_count:bigint>, "
    "entities struct<hashtags:array<struct<text:string,indices:array<int>>>,"
    "user_mentions:array<struct<id:bigint,name:string,screen_name:string>>,"
    "symbols:array<struct<text:string>>,urls:array<struct<url:string,expanded_url:string>>>, "
    "retweeted_status struct<created_at:string,favorite_count:bigint,retweet_count:bigint,"
    "id:bigint,geo:struct<type:string,coordinates:array<double>>,filter_level:string,"
    "full_text:string,text:string,truncated:boolean,source:string,lang:string>, "
    "id_str string, favorited boolean, retweeted boolean, in_reply_to_status_id bigint, "
    "in_reply_to_user_id_str string, display_text_range array<int>, filter_level string"
)

CORRUPT_COLUMN = "_corrupt_record"

# The same schema with the column that receives lines that fail to parse.
RAW_POST_DDL_WITH_CORRUPT = RAW_POST_DDL + f", {CORRUPT_COLUMN} string"


def raw_post_schema(with_corrupt: bool = False) -> T.StructType:
    """The declared schema as a StructType (needs an active Spark session)."""
    return T._parse_datatype_string(RAW_POST_DDL_WITH_CORRUPT if with_corrupt else RAW_POST_DDL)
