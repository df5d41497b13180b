"""Benchmark contamination tests: copies, re-parameterised questions and hard negatives."""

import re

import pytest

from shelfhouse.llm import queries
from shelfhouse.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from shelfhouse.sources.scratch import materialize
from tests.builders import read_rows
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, table

# The benchmark questions are synthetic.
QUESTION_TEMPLATE = (
    "{} walks {} {} to the market while {} rides along the river. "
    "After lunch {} walks another {} {} and meets {} near the old mill. How far did {} walk?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "3", "miles", "Ann", "Tom", "2.5", "miles", "Ann", "he"
)
BOILERPLATE_PHRASE = "which of the following statements about the"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, "what is the smallest prime number that is larger than 90"),
    (3, "too short to count"),
    (4, " ".join(str(n * n) for n in range(20))),
    (5, None),
    (None, generate_prose(77, 30)),
    *(
        (10 + n, f"{BOILERPLATE_PHRASE} {generate_prose(500 + n, 20).lower()}")
        for n in range(40)
    ),
]
CONTAMINATED_TEXTS = {
    ORIGINAL_QUESTION: 1,
    ORIGINAL_QUESTION.lower(): 1,
    ORIGINAL_QUESTION.upper(): 1,
    ORIGINAL_QUESTION.replace(" ", " ,\n "): 1,
    ORIGINAL_QUESTION.replace("river", "canal"): 1,
    ORIGINAL_QUESTION[ORIGINAL_QUESTION.index("After") :]: 1,
    QUESTION_TEMPLATE.format(
        "Élodie", "twelve", "km", "Bo", "Élodie", "1,200", "km", "Bo", "she"
    ): 1,
    "what is the smallest prime number that is larger than 4711": 2,
    BENCHMARK_ITEMS[4][1]: 4,
    BENCHMARK_ITEMS[-1][1]: 49,
    generate_prose(77, 30): None,
}
SCRAMBLED_QUESTION = QUESTION_TEMPLATE.format(
    "Li", "4", "km", "Bo", "Ed", "9", "feet", "Kim", "he"
)
UNCONTAMINATED_TEXTS = [
    SCRAMBLED_QUESTION,
    QUESTION_TEMPLATE.format("Li", "4", "kg", "7", "Li", "Bo", "hours", "7", "8"),
    "too short to count",
    " ".join(str(n) for n in range(50)),
    f"{BOILERPLATE_PHRASE} weather is true",
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return table(spark, items, "item_id long, text string")


@pytest.mark.parametrize("is_large", [False, True])
def test_detects_contamination_without_false_positives(
    spark, request, written_plans, is_large
):
    if is_large:
        request.getfixturevalue("nothing_is_small")
    passages = [*CONTAMINATED_TEXTS, *UNCONTAMINATED_TEXTS]
    texts = [
        f"{generate_prose(n)} {passage} {generate_prose(100 + n)}"
        for n, passage in enumerate(passages)
    ]
    config = MatchConfig(max_broadcast_windows=0) if is_large else MatchConfig()
    actual = find_contamination(
        documents(spark, texts + EDGE_CASE_TEXTS), benchmark(spark), config
    )
    rows = sorted(materialize(actual).collect())

    assert len(rows) == len(texts + EDGE_CASE_TEXTS)
    assert {
        passages[row.doc_id]: row.item_id for row in rows if row.contaminated
    } == CONTAMINATED_TEXTS
    assert (rows[0].matched_tokens, rows[0].slot_consistency) == (32, 1.0)
    scrambled_row = rows[passages.index(SCRAMBLED_QUESTION)]
    assert scrambled_row.matched_tokens == 32 and scrambled_row.slot_consistency < 0.75
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(written_plans)
    )


def test_flags_slot_heavy_questions_but_not_unrelated_numeric_rows(spark):
    # The questions and numbers are synthetic.
    wage_template = "{} earns ${} per hour and works {} hours a day for {} days. How much does he earn?"
    train_template = (
        "A train travels {} {} in {} {}. How many {} does it travel in {} {}?"
    )
    numeric_template = "{} {} {} {} {} {} to {} and {} {} {} {} {} {} {}"
    items = [
        (1, wage_template.format("John", 15, 8, 5)),
        (2, train_template.format(60, "miles", 2, "hours", "miles", 5, "hours")),
        (3, numeric_template.format(*range(14))),
    ]
    expected = [
        (wage_template.format("Mark", 20, 6, 4), True, 1, 20),
        (train_template.format(90, "km", 3, "days", "km", 7, "days"), True, 2, 17),
        (items[0][1].title(), True, 1, 20),
        (items[2][1], True, 3, 16),
        (numeric_template.format(*range(50, 64)), False, 3, 16),
        (numeric_template.format(*range(8), *range(50, 56)), False, 3, 16),
    ]
    docs = documents(spark, [text for text, *_ in expected])
    actual = find_contamination(docs, benchmark(spark, items))
    assert_same_rows(
        actual.select("text", "contaminated", "item_id", "matched_tokens"), expected
    )


def test_slot_heavy_questions_require_consistent_substitutions(spark):
    # The question is synthetic.
    template = "{} pays {} 5, {} owes {} 7, {} lends {} 9 and {} repays {} 2"
    item = template.format(*["Tom", "Ann"] * 4)
    variant = template.format(*["Bo", "Li"] * 4)
    unrelated = template.format("Bo", "Li", "Ed", "Kim", "Al", "Jo", "Max", "Sue")
    clean_df = drop_contaminated(
        documents(spark, [variant, unrelated]), benchmark(spark, [(1, item)])
    )
    assert_same_rows(clean_df, [(1, unrelated)])


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, corpus_dir
):
    items = [row["text"] for row in read_rows(corpus_dir, "benchmark")]
    expected = [
        (row["doc_id"], any(item in (row["text"] or "") for item in items))
        for row in read_rows(corpus_dir, "documents")
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    actual = queries.benchmark_leaks(spark, corpus_dir)
    assert_same_rows(actual.select("doc_id", "contaminated"), expected)


def test_rows_with_duplicate_or_null_ids_are_filtered_independently(spark):
    clean_rows = [
        (1, generate_prose(1), "x", "y"),
        (1, generate_prose(1), "x", "y"),
        (None, None, None, None),
    ]
    contaminated_rows = [
        (1, ORIGINAL_QUESTION, "x", "y"),
        (None, f"{generate_prose(2, 30_000)} {ORIGINAL_QUESTION}", None, None),
    ]
    docs = table(
        spark,
        clean_rows + contaminated_rows,
        "doc_id long, text string, contaminated string, key string",
    )
    assert_same_rows(drop_contaminated(docs, benchmark(spark)), clean_rows)


def test_empty_tables(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []
    unmatched_df = find_contamination(
        documents(spark, [ORIGINAL_QUESTION]), benchmark(spark, [])
    )
    assert_same_rows(unmatched_df, [(0, ORIGINAL_QUESTION, False, None, 0, None)])
