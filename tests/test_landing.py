from tallyhouse.registry.tables import INBOX_FILES
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.landing import land_new_files
from tests.support import tuples


def test_landing_coalesces_small_files_and_preserves_session_config(
    spark, tmp_path, warehouse_dir
):
    parallelism = spark.sparkContext.defaultParallelism
    input_files = [(file_id, b"%d" % file_id) for file_id in range(80 * parallelism)]
    for file_id, body in input_files:
        partition_dir = tmp_path / f"inbox/kind=note/file_id={file_id}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "note.txt").write_bytes(body)
    config_keys = (
        "spark.sql.files.openCostInBytes",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
    )
    original_config = list(map(spark.conf.get, config_keys))
    warehouse = Warehouse(spark, "unused", warehouse_dir)
    land_new_files(warehouse, str(tmp_path / "inbox"), INBOX_FILES)
    landed_df = warehouse.read(INBOX_FILES)
    assert tuples(landed_df.select("file_id", "body")) == input_files
    assert len(landed_df.inputFiles()) <= parallelism + 1
    assert list(map(spark.conf.get, config_keys)) == original_config
