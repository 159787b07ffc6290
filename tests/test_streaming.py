"""The change-log streams agree with the batch jobs whatever the batches and restarts."""

import os

import pytest

from threadsieve import jobs
from threadsieve.operators.changes import enqueue_changes
from threadsieve.plans import index as ix
from threadsieve.sources.tables import ForumTables
from threadsieve.streaming.refresh import read_pending_keys, stream_pending_keys, stream_refresh

from .conftest import rows


def _split_log(spark, folder, out, parts=4):
    """Write the change log as several files, later files holding lower seqs (out of order)."""
    log = spark.read.parquet(folder + "/changelog.parquet")
    seqs = sorted(r.seq for r in log.select("seq").collect())
    bounds = [seqs[len(seqs) * i // parts] for i in range(parts)] + [seqs[-1] + 1]
    for i in range(parts):
        lo, hi = bounds[parts - 1 - i], bounds[parts - i]
        log.where(f"seq >= {lo} and seq < {hi}").write.parquet(f"{out}/part{i}")
    return log


def test_pending_keys_stream_survives_restart(spark, sf001, tmp_path):
    staged = tmp_path / "staged"
    log = _split_log(spark, sf001, str(staged))
    src = tmp_path / "log"
    src.mkdir()

    def arrive(part):
        for i, f in enumerate(sorted((staged / part).glob("*.parquet"))):
            f.rename(src / f"{part}-{i}.parquet")

    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    arrive("part0")
    arrive("part1")
    stream_pending_keys(spark, str(src), out, cp, pattern="*.parquet", files_per_batch=1).awaitTermination()
    first = spark.read.parquet(str(src))
    assert rows(read_pending_keys(spark, out)) == rows(enqueue_changes(first))
    # The restart on the same checkpoint reads only the files that arrived since.
    arrive("part2")
    arrive("part3")
    stream_pending_keys(spark, str(src), out, cp, pattern="*.parquet", files_per_batch=1).awaitTermination()
    assert rows(read_pending_keys(spark, out)) == rows(enqueue_changes(log))


def test_refresh_stream_equals_batch_refresh(spark, tiny, tmp_path):
    tables = ForumTables(spark, tiny)
    logdir = tmp_path / "log"
    log = _split_log(spark, tiny, str(logdir), parts=3)
    root, cp = str(tmp_path / "idx"), str(tmp_path / "cp")
    stream_refresh(spark, tables, str(logdir) + "/*", root, cp, files_per_batch=1).awaitTermination()
    _, batch_rows = ix.refresh_delta(tables, log, str(tmp_path / "batch"))
    from threadsieve.sources import publish as pub
    v = pub.active_version(spark, root, "delta")
    streamed = ix.refresh_rows(pub.read_version(spark, root, "delta", v),
                               pub.read_version(spark, root, "delta", v, "killlist"))
    assert rows(streamed) == rows(batch_rows)
    # A second start with the same checkpoint has nothing new to do and changes nothing.
    stream_refresh(spark, tables, str(logdir) + "/*", root, cp, files_per_batch=1).awaitTermination()
    assert pub.active_version(spark, root, "delta") == v


@pytest.fixture(scope="module")
def tables_of_files(spark, tiny, tmp_path_factory):
    """The tiny data set with each log table stored as a folder of several files."""
    folder = tmp_path_factory.mktemp("tables")
    for name in os.listdir(tiny):
        if name in ("changelog.parquet", "reindexlog.parquet"):
            spark.read.parquet(f"{tiny}/{name}").repartition(3).write.parquet(str(folder / name))
        else:
            (folder / name).symlink_to(f"{tiny}/{name}")
    return str(folder)


@pytest.mark.parametrize("job", [jobs.stream_pending_changes, jobs.stream_post_delta, jobs.stream_changed_items])
def test_streams_read_logs_stored_as_one_file_or_many(spark, tiny, tables_of_files, job):
    streamed = rows(job(spark, tables_of_files), *(["id"] if job != jobs.stream_pending_changes else []))
    assert streamed and streamed == rows(job(spark, tiny), *(["id"] if job != jobs.stream_pending_changes else []))
