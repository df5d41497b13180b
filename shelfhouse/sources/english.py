"""Small English word lists, for enriching a catalogue that has no lists of its own."""

from pyspark.sql import DataFrame, SparkSession

# Words that indicate positive sentiment in a book description.
POSITIVE_WORDS = """
    acclaimed amazing beautiful beloved best brave brilliant captivating celebrated charming
    compelling courage delightful enchanting excellent extraordinary fascinating friendship fun
    funny great gripping happiness happy heartwarming hilarious hope inspiring joy kindness love
    magnificent masterpiece moving peace remarkable stunning tender triumph unforgettable
    uplifting warm wise witty wonderful
""".split()

# Words that indicate negative sentiment in a book description.
NEGATIVE_WORDS = """
    abuse awful betrayal bitter bleak boring brutal corrupt cruel danger dark deadly death despair
    devastating disaster dull evil fear grief grim hate horror lonely loss misery murder nightmare
    pain poverty ruthless sad sinister suffering terrible terrifying terror tragedy tragic
    violence violent wicked worst
""".split()

# Function words, which carry no information about a sentence's topic.
STOP_WORDS = """
    a about after all an and are as at be been but by can for from had has have he her him his how
    i if in into is it its no not of on one or our out s she so than that the their them then there
    they this to up was we were what when which who will with would you your
""".split()


def opinion_words(spark: SparkSession) -> DataFrame:
    """Return the sentiment lexicon with the schema of the ``opinion_words`` input table."""
    entries = [(word, 1) for word in POSITIVE_WORDS] + [
        (word, -1) for word in NEGATIVE_WORDS
    ]
    return spark.createDataFrame(entries, "word string, polarity int")


def stop_words(spark: SparkSession) -> DataFrame:
    """Return the stop words with the schema of the ``stop_words`` input table."""
    return spark.createDataFrame([(word,) for word in STOP_WORDS], "word string")
