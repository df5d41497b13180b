"""Full and incremental warehouse loads across the Bronze, Silver and Gold layers."""

from pyspark.sql import DataFrame

from shelfhouse.jobs.audits import row_counts
from shelfhouse.jobs.bronze import (
    INCREMENT_FILE,
    append_stage,
    load_stage,
    get_load_ids,
)
from shelfhouse.jobs.gold import refresh_gold
from shelfhouse.jobs.silver import build_silver, extend_silver
from shelfhouse.model import (
    AUTHOR_PERFORMANCE,
    DIM_AUTHOR,
    DIM_BOOK,
    FACTS,
    PUBLICATION_TRENDS,
    RAW_BOOKS,
)
from shelfhouse.operators.audits import prepend_labels
from shelfhouse.sources.warehouse import Warehouse

_RECONCILIATION_TABLES = (
    RAW_BOOKS,
    DIM_BOOK,
    DIM_AUTHOR,
    FACTS,
    AUTHOR_PERFORMANCE,
    PUBLICATION_TRENDS,
)


def rebuild(warehouse: Warehouse) -> None:
    """Rebuild Silver and Gold from all Bronze records."""
    build_silver(warehouse, warehouse.read(RAW_BOOKS))
    refresh_gold(warehouse)


def promote_load(warehouse: Warehouse, load_id: str, **silver_options) -> None:
    """Promote one Bronze load to Silver and Gold, passing ``silver_options`` to ``extend_silver``.

    Idempotent: rerunning resumes an interrupted load and adds no rows to a completed one.
    """
    extend_silver(
        warehouse, warehouse.read(RAW_BOOKS, [load_id]), load_id, **silver_options
    )
    refresh_gold(warehouse)


def full_load(warehouse: Warehouse, stage: str) -> DataFrame:
    """Create or overwrite all three layers from staged CSV files. Return row counts per table."""
    load_stage(warehouse, stage)
    rebuild(warehouse)
    return row_counts(warehouse)


def run_incremental_load(
    warehouse: Warehouse,
    stage: str,
    load_id: str,
    file_name: str = INCREMENT_FILE,
    **silver_options,
) -> DataFrame:
    """Load new staged files named ``file_name`` as one batch. Return row counts before and after.

    If the last load under ``load_id`` was interrupted, it is completed first.
    """

    def load_to_silver(batch_id: str) -> None:
        extend_silver(
            warehouse, warehouse.read(RAW_BOOKS, [batch_id]), batch_id, **silver_options
        )

    counts_before = prepend_labels(
        row_counts(warehouse, _RECONCILIATION_TABLES), status="BEFORE LOAD"
    )
    if previous_load_ids := get_load_ids(warehouse, load_id):
        load_to_silver(previous_load_ids[-1])
    if new_load_id := append_stage(warehouse, stage, load_id, file_name):
        load_to_silver(new_load_id)
    refresh_gold(warehouse)
    counts_after = prepend_labels(
        row_counts(warehouse, _RECONCILIATION_TABLES), status="AFTER LOAD"
    )
    return counts_before.unionByName(counts_after).drop("layer")
