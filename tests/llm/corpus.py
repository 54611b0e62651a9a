"""Small test corpora and related helpers. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

SYLLABLES = {
    "en": "th er on an ing ed st wh ly ea ble sh".split(),
    "de": "sch ung keit ein ü ver ge pf tz ö ach lich".split(),
    "fr": "eau oi é ment elle aux que è eux ç ier ou".split(),
}
EDGE_CASE_TEXTS = [None, "", " \t\n", "x", "é😀\u0000\ufeff 中文", "12 34 !!"]
# Written by hand, independently of the templates used to train the scanners.
TECHNICAL_TEXTS = [
    "Docs: https://widgets.example.org/en/stable/api/v2/Reference.html#section-10 (updated at 09:45:10).",
    "The manual (second edition) is available at docs.example.org, and builds are kept at example.com too.",
    "Environment :: WebAssembly :: Emscripten",
    "sdiskpart(device='/dev/sda1', mountpoint='/', fstype='ext4', opts='rw,nosuid')",
    "### [3.5.2](https://example.org/acme/widgets/compare/3.5.1...3.5.2) (2026-02-11)",
    "Works with 1.26.4 - 2.3.0 (see the table); 2.0.1 (2019-07-30) fixed that.",
    "client = Client(api_key=settings.API_KEY, timeout=30.0)",
    "max(rows, key=operator.itemgetter(2))",
    "Set spark.sql.adaptive.coalescePartitions.minPartitionSize=1MB for small inputs.",
    "The key: keep passwords out of version control.",
    "pi is about 3.14159265 and the answer took 1204.375 ms",
]


def words(seed: int, count: int, lang: str = "en") -> list[str]:
    """Generate synthetic words from the given language's syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    ]


def prose(seed: int, count: int = 60, lang: str = "en") -> str:
    """Generate a synthetic text of `count` words."""
    return " ".join(words(seed, count, lang))


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], *extra_columns: str
) -> DataFrame:
    """Create a documents DataFrame with zero-based IDs and optional extra columns to test name collisions."""
    docs_df = spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    ).coalesce(2)
    return docs_df.withColumns({name: lit("clash") for name in extra_columns})


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect the rows as dictionaries, sorted by `key`."""
    return df.toArrow().sort_by(key).to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def make_documents_df_from_bytes(
    spark: SparkSession, texts: Iterable[bytes]
) -> DataFrame:
    """Create a documents DataFrame with zero-based IDs from raw bytes, which may be invalid UTF-8."""
    docs_df = spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text binary"
    ).coalesce(2)
    return docs_df.withColumn("text", col("text").cast("string"))


def reference_ensemble_score(model_sql: str, features: list[float]) -> float:
    """Traverse each tree in the ensemble and return the weighted sum of their predictions."""

    def evaluate_node(nodes) -> float:
        feature, value = next(nodes)
        if not feature:
            return float(value)
        left = evaluate_node(nodes)
        right = evaluate_node(nodes)
        return left if features[int(feature)] <= float(value) else right

    trees = (
        iter(re.findall(r"(?:\[(\d+)\] <= )?([-\d.E]+)D", tree))
        for tree in model_sql.split(" + ")
    )
    return sum(evaluate_node(nodes) * evaluate_node(nodes) for nodes in trees)


def run_duckdb_query(data_dir: str, table: str, sql: str) -> pa.Table:
    """Run a DuckDB query against one corpus table and return the result as an Arrow table."""
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
    )
    return connection.sql(sql).to_arrow_table()
