"""Fixed vocabularies that define results: label classes and keywords, place regions,
extra stop words.  Values are stated as plain text so they can be read and reviewed."""

from __future__ import annotations

# Classes of the keyword labels, by index.
CLASS_NAMES: tuple[str, ...] = ("Request/Need", "Offer/Donation", "Damage/Impact", "Other")
NUM_CLASSES = len(CLASS_NAMES)
OTHER_CLASS = 3

# Keyword rules, in priority order: the first class whose rule matches wins.
# "text" entries match as substrings of the lower-cased text; "tags" entries must
# equal a (lower-case) hashtag exactly.
KEYWORD_RULES: tuple[dict, ...] = (
    {
        "label": 0,
        "text": ("need", "help", "urgent", "please send", "request", "rescue",
                 "shelter needed", "trapped", "asap", "please"),
        "tags": ("help", "rescue", "needs", "shelter"),
    },
    {
        "label": 1,
        "text": ("donate", "donations", "volunteer", "offering", "provide",
                 "supplies available", "fundraiser"),
        "tags": ("donate", "volunteer", "relief", "fundraiser"),
    },
    {
        "label": 2,
        "text": ("damage", "flooded", "power out", "outage", "sewage", "water",
                 "roads closed", "bridge", "hospital"),
        "tags": ("flood", "damage", "powerout", "water", "sewage"),
    },
)

# Spark's standard English stop-word list (StopWordsRemover's "english" default), in
# its own order.
ENGLISH_STOP_WORDS: tuple[str, ...] = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could",
    "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
)

# Tokens removed from model inputs in addition to Spark's standard English stop words.
EXTRA_STOP_WORDS: tuple[str, ...] = ("rt", "amp", "https", "http", "co", "www", "com")

# Region names stripped from the end of place strings.
# US postal codes: the 49 states other than Wyoming ("wy" is deliberately absent), and dc.
US_STATE_CODES: tuple[str, ...] = (
    "al", "ak", "az", "ar", "ca", "co", "ct", "dc", "de", "fl", "ga", "hi", "ia", "id",
    "il", "in", "ks", "ky", "la", "ma", "md", "me", "mi", "mn", "mo", "ms", "mt", "nc",
    "nd", "ne", "nh", "nj", "nm", "nv", "ny", "oh", "ok", "or", "pa", "ri", "sc", "sd",
    "tn", "tx", "ut", "va", "vt", "wa", "wi", "wv",
)
# US state names, the district, and "dc".
US_STATE_NAMES: tuple[str, ...] = (
    "alabama", "alaska", "arizona", "arkansas", "california", "colorado", "connecticut",
    "delaware", "florida", "georgia", "hawaii", "idaho", "illinois", "indiana", "iowa",
    "kansas", "kentucky", "louisiana", "maine", "maryland", "massachusetts", "michigan",
    "minnesota", "mississippi", "missouri", "montana", "nebraska", "nevada",
    "new hampshire", "new jersey", "new mexico", "new york", "north carolina",
    "north dakota", "ohio", "oklahoma", "oregon", "pennsylvania", "rhode island",
    "south carolina", "south dakota", "tennessee", "texas", "utah", "vermont", "virginia",
    "washington", "west virginia", "wisconsin", "wyoming", "district of columbia", "dc",
)
# Canadian province and territory codes, then names.
CA_PROVINCE_CODES: tuple[str, ...] = (
    "ab", "bc", "mb", "nb", "nl", "ns", "nt", "nu", "on", "pe", "qc", "sk", "yt",
)
CA_PROVINCE_NAMES: tuple[str, ...] = (
    "ontario", "quebec", "british columbia", "alberta", "manitoba", "saskatchewan",
    "nova scotia", "new brunswick", "newfoundland and labrador", "prince edward island",
    "northwest territories", "nunavut", "yukon",
)
# Country names and abbreviations.
COUNTRIES: tuple[str, ...] = (
    "united states", "usa", "america", "united kingdom", "uk", "england", "scotland",
    "wales", "northern ireland", "canada", "india", "nigeria", "australia",
)

# Top-level raw fields the cleaning job drops.
DROPPED_RAW_COLUMNS: tuple[str, ...] = (
    "contributors", "favorited", "retweeted", "display_text_range", "id_str",
    "quoted_status_id_str", "quoted_status", "extended_entities", "in_reply_to_status_id",
    "in_reply_to_status_id_str", "in_reply_to_user_id_str",
)
# Nested fields kept by the cleaning job.
KEPT_USER_FIELDS: tuple[str, ...] = (
    "id", "name", "screen_name", "location", "description", "verified", "created_at",
)
KEPT_RETWEET_FIELDS: tuple[str, ...] = (
    "created_at", "favorite_count", "retweet_count", "id", "geo", "filter_level",
    "full_text", "text", "truncated", "source",
)

# Report parameter defaults.
DEFAULT_FILES_LIMIT = 15
