"""Hash digests for comparing long strings without shuffling their contents."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, octet_length, sha2, unhex


def text_digest(*texts: Column) -> Column:
    """Return a null-safe SHA-256 digest of the string columns. Null and '' hash differently."""
    lengths = [coalesce(octet_length(text), lit(-1)) for text in texts]
    return unhex(sha2(concat_ws(":", *lengths, *texts), 256))
