"""DuckDB SQL equivalents of the Silver queries, omitting surrogate keys (values unspecified)."""

from shelfhouse.queries.common_sql import INITIAL_WAREHOUSE, REFRESHED_WAREHOUSE

_LINKS = """SELECT book_id, title, image_url, description, author_name, link.is_new
    FROM bridge_book_author link JOIN dim_book USING (version)"""

DIM_LANGUAGE = f"WITH {INITIAL_WAREHOUSE} SELECT * EXCLUDE is_new FROM dim_language"
DIM_PUBLICATION_YEAR = (
    f"WITH {INITIAL_WAREHOUSE} SELECT * EXCLUDE is_new FROM dim_publication_year"
)
DIM_BOOK = f"WITH {INITIAL_WAREHOUSE} SELECT * EXCLUDE (version, is_new) FROM dim_book"
DIM_AUTHOR = f"WITH {INITIAL_WAREHOUSE} SELECT author_name FROM dim_author"
BRIDGE_BOOK_AUTHOR = f"WITH {INITIAL_WAREHOUSE} SELECT * EXCLUDE is_new FROM ({_LINKS})"
FACT_BOOK_RATINGS = f"""WITH {INITIAL_WAREHOUSE}
    SELECT * EXCLUDE (version, is_new) FROM fact_book_ratings"""

SILVER_BUILD_STAR = f"""WITH {INITIAL_WAREHOUSE}
    SELECT book_id, title, author_name, language_name, publication_year, decade, century,
        average_rating
    FROM fact_book_ratings
    LEFT JOIN bridge_book_author USING (version)
    LEFT JOIN dim_language USING (language_code)
    LEFT JOIN dim_publication_year USING (publication_year)"""

INCREMENTAL_LANGUAGES = f"WITH {REFRESHED_WAREHOUSE} FROM dim_language"
INCREMENTAL_YEARS = f"WITH {REFRESHED_WAREHOUSE} FROM dim_publication_year"
INCREMENTAL_BOOKS = f"WITH {REFRESHED_WAREHOUSE} SELECT * EXCLUDE version FROM dim_book"
INCREMENTAL_AUTHORS = f"WITH {REFRESHED_WAREHOUSE} FROM dim_author"
INCREMENTAL_BRIDGE = f"WITH {REFRESHED_WAREHOUSE} {_LINKS}"
INCREMENTAL_FACTS = (
    f"WITH {REFRESHED_WAREHOUSE} SELECT * EXCLUDE version FROM fact_book_ratings"
)
