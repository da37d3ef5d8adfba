"""Later sessions find what earlier ones stored, and replaced input files give new answers."""

import os
import shutil
import subprocess
import sys
from pathlib import Path
from uuid import uuid4

from shelfspark.plans import queries as Q
from shelfspark.plans.catalog import Catalog
from shelfspark.sources.tables import TABLE_SCHEMAS

SESSION = """
import sys
from pyspark.sql import SparkSession
from shelfspark.plans import queries as Q

folder, shared = sys.argv[1:]
builder = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
spark = builder.config("spark.sql.shuffle.partitions", "4").config("spark.checkpoint.dir", shared).getOrCreate()
print(Q.update_store(spark, folder).count(), Q.stream_isbn_lists(spark, folder).count())
"""


def copy_tables(source: str, target: Path) -> str:
    for name in TABLE_SCHEMAS:
        shutil.copyfile(f"{source}/{name}.parquet", target / f"{name}.parquet")
    return str(target)


def counts_of_new_session(folder: str, shared: Path) -> tuple[int, int]:
    env = os.environ | {"PYTHONPATH": os.pathsep.join([str(Path(__file__).parents[1]), os.environ.get("PYTHONPATH", "")])}
    run = subprocess.run([sys.executable, "-c", SESSION, folder, str(shared)], env=env, capture_output=True, text=True)
    assert run.returncode == 0, run.stderr[-3000:]
    store, keys = run.stdout.split()
    return int(store), int(keys)


def test_next_session_goes_on_from_the_stored_state(spark, data_dir, tmp_path):
    folder, shared = tmp_path / "tables", tmp_path / "shared"
    folder.mkdir()
    copy_tables(f"{data_dir}/sf0.001", folder)
    lines = folder / "isbn_lines.parquet"
    first = lines.rename(folder / "first")
    lines.mkdir()
    shutil.copyfile(first, lines / "part-0.parquet")

    store, keys = counts_of_new_session(str(folder), shared)
    assert store > spark.read.parquet(str(folder / "book_cache.parquet")).count()
    written = set(shared.glob("shelfspark/stream-isbn-lists-*/keys/*.parquet"))
    assert written
    assert counts_of_new_session(str(folder), shared) == (store, keys)
    assert set(shared.glob("shelfspark/stream-isbn-lists-*/keys/*.parquet")) == written

    shutil.copyfile(first, lines / "part-1.parquet")
    assert counts_of_new_session(str(folder), shared) == (store, 2 * keys)


def test_replaced_inputs_give_new_answers(spark, data_dir, tmp_path):
    folder = copy_tables(f"{data_dir}/sf0.001", tmp_path)
    jobs = (Q.distinct_titles, Q.update_store, Q.import_cache_files, Q.stream_isbn_lists)
    answers = lambda path: [sorted(map(str, job(spark, path).collect())) for job in jobs]
    before = answers(folder)
    assert before == answers(f"{data_dir}/sf0.001")
    copy_tables(f"{data_dir}/sf0.01", tmp_path)
    after = answers(folder)
    assert after == answers(f"{data_dir}/sf0.01")
    assert all(a != b for a, b in zip(before, after))


def test_edition_table_follows_a_changed_list(spark, data_dir, tmp_path):
    folder = copy_tables(f"{data_dir}/sf0.001", tmp_path)
    lines = spark.read.parquet(f"{data_dir}/sf0.001/isbn_lines.parquet")
    shorter = lines.where("line_id % 3 <> 0").withColumn("line_id", lines.line_id * 2)
    for table in (lines, shorter, lines):
        (tmp_path / "isbn_lines.parquet").rename(tmp_path / f"old-{uuid4().hex}")
        table.write.parquet(f"{folder}/isbn_lines.parquet")
        for _ in range(2):
            assert sorted(map(str, Q.upsert_editions(spark, folder).collect())) == sorted(map(str, Q.build_editions(spark, folder).collect()))


def test_only_responses_of_missing_keys_are_parsed(spark, data_dir):
    catalog = Catalog(spark, f"{data_dir}/sf0.001")
    plan = catalog.editions_plan()._jdf.queryExecution().optimizedPlan().toString()
    assert "book_cache" not in plan  # read once, when keys are matched with the store
    below_parsing = plan[plan.rindex("max_by") :]
    assert "LeftSemi" in plan and "parse_json" not in below_parsing
