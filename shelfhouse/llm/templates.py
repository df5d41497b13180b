"""Column expressions that normalise a text into a template, with typed slots for variable parts.

"Tom walks 3 miles" and "Ann walks twelve km" have the same template: name, walks, number, length.
Tokens are runs of letters, numbers and currency signs. Case, spacing and punctuation are ignored,
except that an uppercase letter followed by a lowercase letter marks a name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    isnotnull,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    transform,
    when,
    xxhash64,
    zip_with,
)

# English words that fill a slot, keyed by slot type. Units are grouped by what they measure.
SLOT_WORDS = {
    "number": """zero one two three four five six seven eight nine ten eleven twelve thirteen
        fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
        eighty ninety hundred thousand million billion dozen""",
    "pronoun": "he she him her his hers himself herself",
    "length": """mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers
        kilometre kilometres inch inches ft foot feet yard yards mile miles""",
    "mass": "mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons",
    "volume": "ml liter liters litre litres cup cups pint pints quart quarts gallon gallons",
    "time": "seconds minute minutes hour hours day days week weeks month months year years",
    "speed": "mph kph knots",
    "temperature": "celsius fahrenheit kelvin",
    "money": "$ € £ ¥ cent cents dollar dollars euro euros yen rupee rupees usd eur gbp",
}
SLOT_TYPES = ("name", *SLOT_WORDS)
NAME, NUMBER, PRONOUN = map(SLOT_TYPES.index, ("name", "number", "pronoun"))

_TOKEN_PATTERN = r"[\p{L}\p{M}]+|[0-9](?:[0-9.,]*[0-9])?|[$€£¥]"
_SLOT_TYPE_BY_WORD = {
    word: SLOT_TYPES.index(slot_type)
    for slot_type, words in SLOT_WORDS.items()
    for word in words.split()
}


def with_template(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with two equal-length arrays: its lowercased ``words`` and ``template``.

    The template holds the slot type index for each slot and a negative hash for any other word.
    """
    slot_words = list(_SLOT_TYPE_BY_WORD)
    slot_type_map = map_from_arrays(
        lit(slot_words), lit(list(_SLOT_TYPE_BY_WORD.values()))
    )

    def encode_token(token: Column, word: Column) -> Column:
        return (
            when(word.isin(slot_words), slot_type_map[word])
            .when(word < "a", NUMBER)
            .when((token != word) & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}"), NAME)
            .otherwise(xxhash64(word).bitwiseOR(-(1 << 63)))
        )

    tokens = texts.withColumn(
        "tokens", regexp_extract_all("text", lit(_TOKEN_PATTERN), 0)
    )
    words = tokens.withColumn("words", transform("tokens", lambda token: lower(token)))
    templated = words.withColumn("template", zip_with("tokens", "words", encode_token))
    return templated.drop("text", "tokens")


def count_slots_in_window(start: Column, size: int) -> Column:
    """Count the slots in the window of ``size`` tokens beginning at ``start``."""
    return sum(
        (get("template", start + offset) >= 0).cast("int") for offset in range(size)
    )


def fixed_word_mask(start: Column, size: int) -> Column:
    """Return a boolean mask of the fixed (non-slot) words in the ``size`` tokens from ``start``."""
    return array(*(get("template", start + offset) < 0 for offset in range(size)))


def with_window_hashes(
    windows: DataFrame, start: Column, size: int, min_fixed_words: int
) -> DataFrame:
    """Explode windows into one row per lookup hash (``window``), with ``slots`` and ``is_literal``.

    Every window with a fixed word gets a template hash. Windows that are at least half slots, or
    have fewer than ``min_fixed_words`` fixed words, also get a hash of their literal words. This
    distinguishes a copied row of numbers from other rows with the same template.
    """
    slots = col("slots")
    template_hash = xxhash64(
        *(get("template", start + offset) for offset in range(size))
    )
    literal_hash = xxhash64(F.slice("words", start + 1, size))
    is_ambiguous = (2 * slots >= size) | (size - slots < min_fixed_words)
    hashes = array(when(slots < size, template_hash), when(is_ambiguous, literal_hash))
    with_slot_counts = windows.withColumn("slots", count_slots_in_window(start, size))
    hashed = with_slot_counts.select(
        "*", posexplode(hashes).alias("is_literal", "window")
    )
    return hashed.filter(isnotnull("window")).withColumn(
        "is_literal", col("is_literal") == 1
    )
