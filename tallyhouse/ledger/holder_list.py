"""Add, rename and drop the holders of unlisted companies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tallyhouse.functions.text import blank_to_null, tidy
from tallyhouse.ledger.holders import (
    HOLDER_KEY,
    get_current_holders,
    get_latest_snapshot_dates,
    get_latest_snapshots,
)
from tallyhouse.ledger.requests import get_requests_by_kind
from tallyhouse.operators.joins import flag_matches, lookup_join
from tallyhouse.operators.replay import (
    ACCEPTED,
    REQUEST_ORDER,
    WAVE_LENGTH,
    ReplayRule,
    cell,
    replay,
    with_cells,
)
from tallyhouse.sources.scratch import materialize

ADD = "add_holder"
RENAME = "rename_holder"
DROP = "drop_holder"
EDIT_KINDS = [ADD, RENAME, DROP]


def build_opening_list(register: DataFrame) -> DataFrame:
    """Return the current holders with normalized names."""
    return get_current_holders(register).withColumn("full_name", tidy("full_name"))


def _cell_state(name: Column | None = None, bearers: Column | None = None) -> Column:
    """Build a state value: the name for an ID cell (null if not on the list), or the holder count for a name cell."""
    return struct(lit(name).alias("name"), lit(bearers).alias("bearers"))


def _with_edit_cells(edits: DataFrame, state: DataFrame) -> DataFrame:
    current_names = state.select(
        "symbol", col("cell").alias("id_cell"), col("value.name").alias("old_name")
    )
    enriched_edits = lookup_join(
        edits.withColumn("id_cell", cell("id", "party")),
        current_names,
        ["symbol", "id_cell"],
    )
    return with_cells(
        enriched_edits, "id_cell", cell("name", "old_name"), cell("name", "full_name")
    )


def _apply_edit(request: dict, cells: dict) -> dict:
    holder_state = cells.setdefault(request["id_cell"], {"name": None})
    new_name = request["full_name"]
    if request["kind"] != ADD and holder_state["name"] is None:
        return {"status": "not_listed"}
    if request["kind"] == ADD and holder_state["name"] is not None:
        return {"status": "id_taken"}
    if request["kind"] == ADD and cells.get(f"name:{new_name}", {}).get("bearers"):
        return {"status": "name_taken"}
    for name, delta in ((holder_state["name"], -1), (new_name, 1)):
        if name is not None:
            cells.setdefault(f"name:{name}", {"bearers": 0})["bearers"] += delta
    holder_state["name"] = new_name
    return {"status": ACCEPTED}


EDIT_RULE = ReplayRule("symbol", "status string", _with_edit_cells, _apply_edit)


def decide_edits(
    requests: DataFrame,
    register: DataFrame,
    holders: DataFrame,
    wave_length: int = WAVE_LENGTH,
) -> DataFrame:
    """Validate each add, rename and drop request against the holders from ``build_opening_list`` and set its status.

    A new holder needs an unused ID and name. A holder who ever held shares or appears in a transfer cannot be dropped.
    """
    edits = get_requests_by_kind(requests, EDIT_KINDS, "party", "full_name").withColumn(
        "full_name", when(col("kind") != DROP, blank_to_null(tidy("full_name")))
    )
    parties_with_history = (
        requests.where(col("kind") == "transfer")
        .select("symbol", explode(array("party", "counterparty")).alias("party"))
        .union(register.where(col("shares") > 0).select(*HOLDER_KEY))
    )
    flagged_edits = flag_matches(
        edits, parties_with_history, ["symbol", "party"], "has_history"
    )
    flagged_edits = flag_matches(flagged_edits, register, ["symbol"], "has_register")
    status = (
        when(col("party").isNull(), "no_party")
        .when((col("kind") != DROP) & col("full_name").isNull(), "no_name")
        .when(~col("has_register"), "no_register")
        .when((col("kind") == DROP) & col("has_history"), "has_history")
    )
    id_cells = holders.select(
        "symbol", cell("id", "national_id"), _cell_state(name=col("full_name"))
    )
    name_cells = holders.groupBy("symbol", cell("name", "full_name")).agg(
        _cell_state(bearers=count("*"))
    )
    prevalidated_edits = flagged_edits.select(*edits.columns, status.alias("status"))
    return replay(
        prevalidated_edits,
        EDIT_RULE,
        materialize(id_cells.union(name_cells).toDF("symbol", "cell", "value")),
        wave_length,
    )


def apply_edits_to_list(holders: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply accepted edits to the holder list. An ``added`` holder starts with zero shares and null details."""
    edits_per_holder = edits.groupBy("symbol", col("party").alias("national_id")).agg(
        max_by("full_name", struct(*REQUEST_ORDER)).alias("new_name"),
        bool_or(col("kind") == ADD).alias("was_added"),
    )
    was_added = coalesce("was_added", lit(False))
    detail_columns = [
        name
        for name in holders.columns
        if name not in (*HOLDER_KEY, "full_name", "shares")
    ]
    return (
        holders.join(edits_per_holder, HOLDER_KEY, "full")
        .select(
            *HOLDER_KEY,
            when(col("was_added").isNull(), col("full_name"))
            .otherwise(col("new_name"))
            .alias("full_name"),
            when(was_added, 0).otherwise(col("shares")).alias("shares"),
            was_added.alias("added"),
            *[when(~was_added, col(name)).alias(name) for name in detail_columns],
        )
        .dropna(subset=["full_name"])
    )


def apply_edits_to_snapshots(register: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each edited company's latest snapshot with the accepted edits applied. Unedited rows are unchanged."""
    affected_register = lookup_join(
        register, edits.select("symbol").distinct(), "symbol", "left_semi"
    )
    latest_rows = get_latest_snapshots(affected_register).drop("snapshot_date")
    updated_holders = apply_edits_to_list(
        latest_rows.dropna(subset=["national_id"]), edits
    ).drop("added")
    return lookup_join(
        updated_holders.unionByName(latest_rows.where(isnull("national_id"))),
        get_latest_snapshot_dates(affected_register),
        "symbol",
    )


def with_listed_names(records: DataFrame, holders: DataFrame) -> DataFrame:
    """Update each record's full_name from the holder list where its symbol and national_id match."""
    joined = lookup_join(
        records,
        holders.select(*HOLDER_KEY, col("full_name").alias("listed_name")),
        HOLDER_KEY,
    )
    return joined.withColumn("full_name", coalesce("listed_name", "full_name")).select(
        *records.columns
    )
