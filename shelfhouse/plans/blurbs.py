"""One-sentence abstractive summaries of book descriptions.

Content selection is learned from the catalogue's titles, following Banko, Mittal and Witbrock,
"Headline Generation Based on Statistical Translation" (ACL 2000): a word is salient if books that
have it in their description tend to have it in their title. A summary names the description's main
character and its main subjects, which must be words that the catalogue uses as nouns.

A summary may open with a broader theme, which need not occur in the description. A noun supports a
theme if texts containing it have that theme as their top subject far more often than expected by
chance. A theme is used only if several of the description's nouns support it, including most of its
subjects. The keywords are inserted into a fixed English template; there is no language model.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    base64,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    greatest,
    initcap,
    isnotnull,
    lit,
    log,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from shelfhouse.functions.digests import text_digest
from shelfhouse.functions.text import tokens
from shelfhouse.operators.joins import join_dimension, join_and_repartition
from shelfhouse.operators.keys import with_surrogate_keys
from shelfhouse.operators.ranking import (
    RANK,
    ascending,
    descending,
    first_per_group,
    top_n_per_group,
)
from shelfhouse.sources.scans import estimate_num_partitions
from shelfhouse.sources.scratch import materialize

_SUBJECTS = 3
_MARKUP = r"</?[a-zA-Z][^<>]*>|&#?\w+;"
# A word that occurs in more than this fraction of the texts is treated as a stop word.
_FUNCTION_WORD_SHARE = 0.4
# A word counts as a name if it appears in lower case in less than this fraction of its texts.
_NAME_LOWER_CASE_SHARE = 0.1
# Smoothing prior for each word's title rate: a pseudo-count of texts and their title rate.
_PRIOR_TEXTS, _PRIOR_TITLE_RATE = 20, 0.002
# A word counts as a noun if at least this fraction of its occurrences end a phrase.
_NOUN_SHARE = 0.4
# Theme support thresholds: the minimum lift over chance, and standard deviations above that lift.
_LEAST_LIFT, _LEAST_EVIDENCE = 1.5, 2.0
_LEAST_SUPPORTERS = 2

# The English conjunctions, prepositions and auxiliaries that, like punctuation, follow the end of a
# phrase. An adjective is followed by its noun instead, and a verb by an article.
_AFTER_PHRASE = (
    "and|or|but|of|in|on|at|to|for|with|from|by|that|is|are|was|were|has|have"
)
# Matches a word, including the trailing space if the phrase continues.
_WORD_USE = rf"[\p{{L}}\p{{N}}]+(?: (?!(?:{_AFTER_PHRASE}) )(?=[\p{{L}}\p{{N}}]))?"


def _count_word_occurrences(texts: DataFrame) -> DataFrame:
    """Count ``uses`` and ``phrase_ends`` per text and ``word``, and flag title and lower-case use."""
    plain_text = regexp_replace("description", _MARKUP, " ")
    occurrence = explode(regexp_extract_all(plain_text, lit(_WORD_USE), 0)).alias("use")
    word = lower(rtrim("use"))
    return (
        texts.withColumn("title_words", tokens(concat_ws("", "title")))
        .select("text_id", "title_words", occurrence)
        .groupBy("text_id", word.alias("word"))
        .agg(
            count("*").alias("uses"),
            count_if(~col("use").endswith(" ")).alias("phrase_ends"),
            F.max(array_contains("title_words", word)).alias("in_title"),
            F.max(rtrim("use") == word).alias("lower_case"),
        )
    )


def _vocabulary(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return the names and nouns with their ``is_name`` flag and ``salience``, dropping other words."""
    title_words = texts.select(
        explode(array_distinct(tokens(col("title")))).alias("word")
    )
    counts = (
        occurrences.unionByName(title_words, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            count("uses").alias("texts"),
            count_if(col("uses").isNull()).alias("titles"),
            count_if(col("in_title")).alias("own_titles"),
            count_if(col("lower_case")).alias("lower_case"),
            (F.sum("phrase_ends") >= _NOUN_SHARE * F.sum("uses")).alias("is_noun"),
        )
        .filter((col("texts") > 0) & col("word").rlike(r"\p{L}{2}"))
    )
    num_texts = texts.agg(count("*")).scalar()
    doc_freq = col("texts")
    excess_titles = greatest(
        col("own_titles") - doc_freq * (col("titles") / num_texts), lit(0.0)
    )
    title_rate = (excess_titles + _PRIOR_TEXTS * _PRIOR_TITLE_RATE) / (
        doc_freq + _PRIOR_TEXTS
    )
    is_name = col("lower_case") < _NAME_LOWER_CASE_SHARE * doc_freq
    is_content_word = doc_freq <= _FUNCTION_WORD_SHARE * num_texts + _PRIOR_TEXTS
    return counts.filter(is_content_word & (is_name | col("is_noun"))).select(
        "word",
        is_name.alias("is_name"),
        (title_rate * log((num_texts + 1) / doc_freq)).alias("salience"),
        (doc_freq / num_texts).alias("text_share"),
    )


def _extract_keywords(weighted_words: DataFrame) -> DataFrame:
    """Return each text's main ``character``, if any, and its ``subjects`` by descending weight."""
    order = descending("weight") + ascending("word")
    top_words = top_n_per_group(
        weighted_words, ["text_id", "is_name"], order, _SUBJECTS
    )
    subjects = sort_array(collect_list(when(~col("is_name"), struct(RANK, "word"))))
    character = F.max(when(col("is_name") & (col(RANK) == 1), initcap("word")))
    return top_words.groupBy("text_id").agg(
        subjects["word"].alias("subjects"), character.alias("character")
    )


def _compute_theme_support(nouns: DataFrame) -> DataFrame:
    """Return the themes each ``word`` supports; ``leads`` counts the texts with that top subject."""
    theme_counts = nouns.filter(col("word") == col("theme")).groupBy("theme")
    theme_counts = materialize(theme_counts.agg(count("*").alias("leads")))
    cooccurrences = nouns.groupBy("word", "text_share", "theme").count()
    expected_count = col("leads") * col("text_share")
    z_score = (col("count") - _LEAST_LIFT * expected_count) / sqrt("count")
    candidates = join_dimension(materialize(cooccurrences), theme_counts, "theme")
    return candidates.filter(z_score >= _LEAST_EVIDENCE).select(
        "word", "theme", "leads"
    )


def _select_themes(
    weighted_words: DataFrame, keywords: DataFrame, num_partitions: int
) -> DataFrame:
    """Select each text's best-supported ``theme``, if any, breaking ties by theme frequency."""
    nouns = weighted_words.filter(~col("is_name")).join(keywords, "text_id")
    is_subject = array_contains("subjects", col("word")).alias("is_subject")
    top_subject = get("subjects", 0).alias("theme")
    nouns = materialize(
        nouns.select("text_id", "word", "text_share", is_subject, top_subject)
    )
    theme_support = materialize(_compute_theme_support(nouns))
    votes = join_and_repartition(
        nouns.drop("theme"), theme_support, "word", "text_id", num_partitions
    )
    vote_counts = votes.groupBy("text_id", "theme").agg(
        count("*").alias("supporters"),
        count_if(col("is_subject")).alias("subjects"),
        F.max("leads").alias("leads"),
    )
    order = descending("subjects", "supporters", "leads") + ascending("theme")
    candidates = vote_counts.filter(col("subjects") >= _LEAST_SUPPORTERS)
    return first_per_group(candidates, ["text_id"], order).select("text_id", "theme")


def _build_summary_sentence() -> Column:
    theme = coalesce("theme", get("subjects", 0))
    other_subjects = array_remove("subjects", theme)
    subject_list = regexp_replace(
        array_join(other_subjects, ", "), r", (?=[^,]+$)", " and "
    )
    opening = concat(lit("A book"), coalesce(concat(lit(" about "), theme), lit("")))
    clauses = concat_ws(
        " and ",
        concat(lit("follows "), "character"),
        when(size(other_subjects) > 0, concat(lit("touches on "), subject_list)),
    )
    return concat(concat_ws(" that ", opening, nullif(clauses, lit(""))), lit("."))


def with_abstractive_summary(books: DataFrame) -> DataFrame:
    """Add ``ai_summary``: null for a null description, and '' for one without words."""
    description = col("description")
    digest = when(description.isNotNull(), base64(text_digest(description)))
    books = books.withColumn("digest", digest)
    descriptions = books.filter(description.isNotNull()).select(
        "digest", "title", "description"
    )
    texts = first_per_group(descriptions, ["digest"], ascending("title"))
    texts = materialize(with_surrogate_keys(texts, "text_id"))
    num_partitions = estimate_num_partitions(texts)
    occurrences = materialize(
        _count_word_occurrences(texts.repartition(num_partitions, "text_id"))
    )
    weighted_words = join_dimension(
        occurrences, materialize(_vocabulary(texts, occurrences)), "word"
    )
    weighted_words = weighted_words.withColumn(
        "weight", col("salience") * (1 + log("uses"))
    )
    weighted_words = weighted_words.repartition(num_partitions, "text_id")
    keywords = materialize(_extract_keywords(weighted_words))

    themes = _select_themes(weighted_words, keywords, num_partitions)
    summary_inputs = keywords.join(themes, "text_id", "left").join(texts, "text_id")
    sentences = materialize(
        summary_inputs.select("digest", _build_summary_sentence().alias("sentence"))
    )
    summary = when(isnotnull("digest"), coalesce("sentence", lit("")))
    summarised = join_dimension(books, sentences, "digest", "left")
    return summarised.withColumn("ai_summary", summary).drop("digest", "sentence")
