"""Tests for column expressions against hand-calculated values."""

import pytest
from pyspark.sql.functions import array_size, col, format_string, when

from shelfhouse.functions.digests import text_digest
from shelfhouse.functions.json_values import (
    as_array,
    as_integer,
    as_text,
    member,
    parse_json_strict,
)
from shelfhouse.functions.languages import MAIN_LANGUAGES, language_name
from shelfhouse.functions.names import folded_name, split_names
from shelfhouse.functions.numbers import (
    correlation,
    exact_mean,
    round_half_away_from_zero,
)
from shelfhouse.functions.text import marked_negations, term_counts, tokens
from shelfhouse.functions.years import (
    MODERN_CENTURIES,
    century_label,
    decade_label,
    whole_year,
)


@pytest.fixture
def check(spark):
    """Assert that an expression maps each input to its expected output, and null to null."""

    def assert_expression(expression, data_type, expected):
        expected = {None: None} | expected
        df = spark.createDataFrame(
            [(value,) for value in expected], f"value {data_type}"
        )
        assert dict(df.select("value", expression(col("value"))).collect()) == expected

    return assert_expression


def test_rounds_half_away_from_zero(check):
    cases = {4.015: 4.02, -4.015: -4.02, 1.005: 1.01, 4.0149: 4.01, 4.02 - 4.015: 0.01}
    check(
        lambda value: round_half_away_from_zero(value, 2),
        "double",
        cases | {1e300: 1e300},
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_mean_of_many_rows_is_exact_regardless_of_partitioning(spark, partitions):
    rating = when(col("id") % 2 == 0, 4.01).otherwise(4.02)
    assert (
        spark.range(0, 4_000_000, 1, partitions).agg(exact_mean(rating)).first()[0]
        == 4.015
    )


def test_mean_preserves_precision_beyond_four_decimals(spark):
    df = spark.createDataFrame([(0.00001,), (0.00004,), (None,)], "value double")
    assert df.agg(exact_mean(col("value"))).first()[0] == pytest.approx(0.000025)


def test_correlation_is_null_for_zero_variance(spark):
    rows = [
        ("line", 1.0, 3.0),
        ("line", 2.0, 1.0),
        ("flat", 0.1, 1.0),
        ("flat", 0.1, 2.0),
    ]
    df = spark.createDataFrame(
        [*rows, ("lone", 1.0, 1.0)], "name string, x double, y double"
    )
    actual_df = df.groupBy("name").agg(correlation(col("x"), col("y")))
    assert dict(actual_df.collect()) == {"line": -1.0, "flat": None, "lone": None}


def test_years_are_rounded_and_null_on_long_overflow(check):
    cases = {
        1999.5: 2000,
        1998.5: 1999,
        -0.5: -1,
        1999.49: 1999,
        2.0**63: None,
        -1e300: None,
    }
    check(whole_year, "double", cases | {-(2.0**63): -(2**63)})


def test_decades_are_floored(check):
    cases = {1999: "1990s", 2000: "2000s", -725: "-730s", 5: "0s", -1: "-10s"}
    check(decade_label, "long", cases | {-(2**63): "-9223372036854775810s"})


def test_centuries_start_at_multiples_of_100(check):
    early = {
        -1: "BC",
        0: "1st Millennium",
        999: "1st Millennium",
        1000: "11th",
        1299: "13th",
    }
    check(
        century_label,
        "long",
        early | {1899: "19th", 1900: "20th", 2000: "21st", 20110: "21st"},
    )
    check(
        lambda year: century_label(year, MODERN_CENTURIES),
        "long",
        {-5: "20th", 2000: "21st"},
    )


def test_known_language_codes_map_to_names(check):
    # The catalogue's code-to-name mapping, defined independently of the library's lookup table.
    mapping = """eng=English; en-US=English (US); en-GB=English (UK); en-CA=English (Canada);
        spa=Spanish; fre=French; ger=German; jpn=Japanese; por=Portuguese; ita=Italian; rus=Russian;
        chi=Chinese; ara=Arabic; dut=Dutch; swe=Swedish; nor=Norwegian; dan=Danish; fin=Finnish;
        pol=Polish; tur=Turkish; kor=Korean; gre=Greek; heb=Hebrew; hun=Hungarian; cze=Czech;
        rum=Romanian; ind=Indonesian; hin=Hindi; ben=Bengali; vie=Vietnamese; tha=Thai;
        ukr=Ukrainian; cat=Catalan; lat=Latin; wel=Welsh; gla=Scottish Gaelic; gle=Irish;
        mul=Multiple Languages; zxx=No Linguistic Content"""
    check(
        language_name,
        "string",
        dict(entry.strip().split("=") for entry in mapping.split(";")),
    )


def test_unknown_language_falls_back_to_code(check):
    cases = {"kor": "Korean", "en-GB": "English (UK)", "ENG": "ENG", " eng": " eng"}
    check(language_name, "string", cases)
    main_language_cases = {"kor": "kor", "spa": "Spanish"}
    check(
        lambda code: language_name(code, MAIN_LANGUAGES), "string", main_language_cases
    )


def test_split_names_splits_on_every_comma_and_trims_only_spaces(check):
    cases = {"King, Jr.": ["King", "Jr."], " A ,, A,a": ["A", "a"], ", ": []}
    check(split_names, "string", cases | {"\tA ,B\u00a0": ["\tA", "B\u00a0"]})


def test_name_normalisation_keeps_only_base_letters_and_numbers(check):
    cases = {
        "Zo\u00e9 O'Neil 2": "zoeoneil2",
        "ZOE\u0301": "zoe",
        "\u0141ukasz": "\u0142ukasz",
    }
    check(folded_name, "string", cases | {"?!": "", "\ud55c": "\u1112\u1161\u11ab"})


def test_tokens_are_alphanumeric_sequences(check):
    cases = {"It's 21.5_OK": ["it", "s", "21", "5", "ok"], " ... ": [], "": []}
    cases |= {"\u0414\u0410\u00a0e\u0301\u00bd": ["\u0434\u0430", "e", "\u00bd"]}
    check(tokens, "string", cases)


def test_terms_are_counted_per_row(spark):
    df = spark.createDataFrame(
        [(list("babcb"),), (["a"],), ([],)], "found array<string>"
    )
    actual = [row[0] for row in df.select(term_counts("found")).collect()]
    assert actual == [[("a", 1), ("b", 3), ("c", 1)], [("a", 1)], []]


def test_negation_marks_only_next_token(check):
    check(
        marked_negations,
        "string",
        {"Never, dull or sad": ["never", "not dull", "or", "sad"]},
    )


def test_digest_avoids_concatenation_collisions(spark):
    pairs = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a:", "b"),
        ("a", ":b"),
        (None, None),
        ("", ""),
    ]
    df = spark.createDataFrame(pairs * 2, "one string, other string")
    assert df.select(text_digest(col("one"), col("other"))).distinct().count() == len(
        pairs
    )


def test_strict_json_parsing_rejects_malformed_documents(check):
    invalid = [
        "",
        "{",
        '{"a": 1} x',
        "1, 2",
        "[1",
        '"a',
        "1]",
        "{'a': 1}",
        "NaN",
        '{"a": ["\\q"]}',
    ]
    invalid += ['1,"end of document"]', "[01]", '"a\nb"', '{"a": 1,}']
    valid = [' {"a": 1}\n', "null", '"a\\""', '{"a": 1, "a": 2}', "[1e999]"]
    cases = dict.fromkeys(invalid) | dict.fromkeys(valid, True)
    check(lambda text: when(parse_json_strict(text).isNotNull(), True), "string", cases)


def test_duplicate_json_key_uses_last_value(spark, check):
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    cases = {
        '{"a": "x", "b": 1, "b": 2, "a": "\\u00e9\\n"}': "\u00e9\n",
        '[{"a": "x"}]': None,
    }
    cases |= {'{"A": "x"}': None, '"{\\"a\\": \\"x\\"}"': None, '{"\\u0061": ""}': ""}
    check(lambda text: as_text(member(parse_json_strict(text), "a")), "string", cases)


def test_json_values_are_not_coerced(check):
    def field_expr(read):
        return lambda text: read(
            member(parse_json_strict(format_string('{"a": %s}', text)), "a")
        )

    check(
        field_expr(as_text),
        "string",
        {'"5"': "5", "5": None, "true": None, '["x"]': None},
    )
    integers = {"5": 5, "-5": -5, "9" * 25: 2**63 - 1}
    check(
        field_expr(as_integer),
        "string",
        integers | {'"5"': None, "5.0": None, "true": None},
    )
    array_sizes = {"[1, null]": 2, "[]": 0, '"[1]"': None, "{}": None}
    check(field_expr(lambda value: array_size(as_array(value))), "string", array_sizes)
