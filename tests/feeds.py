"""File-based feeds for streaming tests. All posts are synthetic."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from tablewright.sources.tables import stream_parquet
from tests.odd_tables import make_post


class FileFeed:
    """Generates files of ten records each: four posts about solar power, three other posts and three malformed."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.n_files = 0
        (folder / "feed.parquet").mkdir(parents=True)

    def add(self, *tables):
        """Write each table as a Parquet file and return a stream of all files, one per batch."""
        for table in tables:
            path = self.folder / "feed.parquet" / f"{self.n_files}.parquet"
            pq.write_table(table, path)
            os.utime(path, (1_700_000_000 + self.n_files,) * 2)
            self.n_files += 1
        return stream_parquet(self.spark, str(self.folder), "feed", files_per_batch=1)

    def deliver(self, n_files):
        payloads = [
            [make_post("solar", f"user{n % 2}", id=n), make_post("wind"), "{bad"][n % 3]
            for n in range(10)
        ]
        offsets = range(10 * self.n_files, 10 * (self.n_files + n_files), 10)
        return self.add(
            *[
                pa.table({"seq": range(start, start + 10), "payload": payloads})[::-1]
                for start in offsets
            ]
        )

    def stored(self):
        return self.spark.read.parquet(f"{self.folder}/feed.parquet")

    def seqs(self, *positions):
        return [(seq,) for seq in range(10 * self.n_files) if seq % 10 in positions]


def delete_commit_marker(folder, batch_no):
    """Delete the last batch's commit marker so that it reruns on restart even though it was already written."""
    for name in (str(batch_no), f".{batch_no}.crc"):
        os.remove(f"{folder}/checkpoint/commits/{name}")
