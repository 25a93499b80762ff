"""Merging a stream's small files changes no row, whatever happens meanwhile."""

import collections
import os

import pytest

from millrace import sinks, sources
from millrace.plans.signups import merge_users_folder
from millrace.session import table_name
from millrace.sinks import compaction
from millrace.streaming.signups import users_folder

PARTITION = "publish_date"


class Folder:
    """A users folder, its stream and the channel that this reads."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, str(root / "with space")
        self.table, self.location = table_name("signup_users"), os.path.join(self.root, "users")
        self.place = (self.table, self.location, os.path.join(self.root, "kept"))

    def take(self, messages, batches):
        channel = os.path.join(self.root, "channel")
        sinks.publish(messages.repartition(batches), channel)
        stream = sources.stream_channel(self.spark, channel, max_files_per_trigger=1)
        users_folder(stream, self.table, self.location, os.path.join(self.root, "checkpoint")).awaitTermination()

    def rows(self):
        return collections.Counter(map(tuple, compaction.read_merged(self.spark, *self.place).collect()))

    def report(self):
        return {row[PARTITION]: (row.rows, row.files) for row in compaction.file_report(self.spark, *self.place, PARTITION).collect()}


def test_rows_stay_and_the_stream_goes_on(spark, tmp_path, folder):
    kept = Folder(spark, tmp_path)
    messages = sources.signup_messages(spark, folder)
    kept.take(messages.where("message_id % 3 > 0"), 10)
    before, files = kept.rows(), kept.report()
    assert before == collections.Counter(map(tuple, spark.table(kept.table).collect()))
    report = {r.publish_date: tuple(r)[1:] for r in merge_users_folder(spark, *kept.place).collect()}
    assert report == {day: (rows, n, 1) for day, (rows, n) in files.items()} and max(n for _, n in files.values()) > 1
    assert kept.rows() == before
    manifest = spark.table(f"{kept.table}_merged_files").inputFiles()
    merge_users_folder(spark, *kept.place)
    assert spark.table(f"{kept.table}_merged_files").inputFiles() == manifest  # nothing left to do
    kept.take(messages.where("message_id % 3 = 0"), 2)
    everything = collections.Counter(map(tuple, spark.table(kept.table).collect()))
    assert kept.rows() == everything != before
    merge_users_folder(spark, *kept.place)
    assert kept.rows() == everything and all(n == 1 for _, n in kept.report().values())


def test_a_merge_cut_off_changes_nothing(spark, tmp_path, folder, monkeypatch):
    kept = Folder(spark, tmp_path)
    kept.take(sources.signup_messages(spark, folder), 4)
    before, files = kept.rows(), kept.report()

    def fail(*_):
        raise OSError("cut off before the switch")

    with monkeypatch.context() as patch:
        patch.setattr(compaction, "replace_table", fail)
        with pytest.raises(OSError):
            merge_users_folder(spark, *kept.place)
    assert kept.rows() == before and kept.report() == files
    merge_users_folder(spark, *kept.place)
    assert kept.rows() == before and all(n == 1 for _, n in kept.report().values())


def test_only_files_too_small_together_are_merged(spark):
    sizes = {"a": [10, 200, 5, 99], "b": [60, 60], "c": [50, 49], "d": [3], "e": [40] * 30}
    files = spark.createDataFrame([(day, f"{day}{i}", size, 1) for day, found in sizes.items() for i, size in enumerate(found)], "day string, _file string, bytes long, rows long")
    plan = collections.defaultdict(list)
    for row in compaction._to_merge(files, "day", small_bytes=100, merged_bytes=400).collect():
        plan[row._file[0], row.part].append(row._file)
    assert {key: sorted(found) for key, found in plan.items() if key[0] != "e"} == {("a", 0): ["a0", "a2", "a3"], ("c", 0): ["c0", "c1"]}
    assert sorted(len(found) for (day, _), found in plan.items() if day == "e") == [10, 10, 10]
