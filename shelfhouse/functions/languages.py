"""Display names for language codes."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, from_json, lit, try_element_at

# The catalogue's language codes (ISO 639-2, and regional tags for English) and their names.
ALL_LANGUAGES = {
    "eng": "English",
    "en-US": "English (US)",
    "en-GB": "English (UK)",
    "en-CA": "English (Canada)",
    "spa": "Spanish",
    "fre": "French",
    "ger": "German",
    "jpn": "Japanese",
    "por": "Portuguese",
    "ita": "Italian",
    "rus": "Russian",
    "chi": "Chinese",
    "ara": "Arabic",
    "dut": "Dutch",
    "swe": "Swedish",
    "nor": "Norwegian",
    "dan": "Danish",
    "fin": "Finnish",
    "pol": "Polish",
    "tur": "Turkish",
    "kor": "Korean",
    "gre": "Greek",
    "heb": "Hebrew",
    "hun": "Hungarian",
    "cze": "Czech",
    "rum": "Romanian",
    "ind": "Indonesian",
    "hin": "Hindi",
    "ben": "Bengali",
    "vie": "Vietnamese",
    "tha": "Thai",
    "ukr": "Ukrainian",
    "cat": "Catalan",
    "lat": "Latin",
    "wel": "Welsh",
    "gla": "Scottish Gaelic",
    "gle": "Irish",
    "mul": "Multiple Languages",
    "zxx": "No Linguistic Content",
}

# By default, incremental loads map only these codes to display names.
MAIN_LANGUAGES = {code: ALL_LANGUAGES[code] for code in ("eng", "spa", "jpn")}


def language_name(code: Column, names: Mapping[str, str] = ALL_LANGUAGES) -> Column:
    """Look up a code's display name by exact match, falling back to the code itself."""
    lookup = from_json(lit(json.dumps(dict(names))), "map<string,string>")
    return coalesce(try_element_at(lookup, code), code)
