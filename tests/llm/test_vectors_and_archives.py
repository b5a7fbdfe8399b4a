"""Nearest neighbours against brute force, and web archives against what was put in.

All vectors and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import io
import zipfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadcast.llm import nearest, web_archive


def test_recall_and_scores(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(3000, 24)).astype(np.float32)
    vectors[1500:2500] = vectors[7]  # one vector shared by a third of the rows
    odd = [(5000, None), (5001, []), (5002, [0.0] * 24), (5003, [None] * 24), (5004, [float("nan")] * 24), (None, [1.0] * 24)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    got = nearest.nearest_neighbours(table, F.col("vec_id") % 50 == 0, sample_rows=1000, leaf_rows=32, visits=120, block_rows=20).toPandas()
    wide = vectors.astype(float)
    norms, hits = np.sqrt((wide**2).sum(axis=1)), 0
    for q, rows in got.groupby("query_id"):
        assert rows["rank"].tolist() == [1, 2, 3, 4, 5] and q not in set(rows.vec_id)
        exact = np.array([wide[q] @ wide[v] / norms[q] / norms[v] for v in rows.vec_id])
        assert np.allclose(rows.score, exact, rtol=1e-12)
        cosine = np.delete(wide @ wide[q] / norms / norms[q], q)
        best = np.delete(np.arange(3000), q)[np.lexsort((np.delete(np.arange(3000), q), -cosine.round(12)))[:5]]
        hits += len(set(best) & set(rows.vec_id))
        if 1500 <= q < 2500:
            assert rows.vec_id.tolist() == [v for v in (7, *range(1500, 1510)) if v != q][:5]
    assert got.query_id.nunique() == 60 and hits >= 0.9 * 300


def test_small_and_empty_tables(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0]), (2, [0.0, 2.0])], "vec_id long, embedding array<double>")
    asked = F.col("vec_id") == 0
    assert [(r.vec_id, r.score) for r in nearest.nearest_neighbours(table, asked).orderBy("rank").collect()] == [(1, 1.0), (2, 0.0)]
    assert nearest.nearest_neighbours(table.where("vec_id > 5"), asked).count() == 0


@pytest.fixture(scope="module")
def pages(spark):
    long = "é" * 600
    rows = [(1, "http://a.example/x y", long), (2, None, long), (3, "http://c.example/", long), (4, "http://d.example/", "short"), (5, "http://e.example/", "short"), (6, "u\r\nv", None), (None, "http://f.example/", "\r\n\r\n")]
    return rows, spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("x"))


@pytest.mark.parametrize("max_bytes", [1, 1 << 20])
def test_pages_come_back(pages, tmp_path, max_bytes):
    rows, table = pages
    packages = web_archive.write_archives(table.coalesce(1), f"file:{tmp_path}/packages", max_bytes=max_bytes)
    assert packages.count() == (len(rows) if max_bytes == 1 else 1)
    got = {r.id: r for r in web_archive.read_archives(packages).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        raw, r = (html or "").encode(), got[page]
        assert (r.payload_bytes, r.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (r.type, r.refers_to, r.payload) == (("revisit", 3, None) if page in (1, 2) else ("response", None, raw))
    assert got[1].url == "http://a.example/x%20y" and got[2].url is None


def test_no_pages(pages, tmp_path):
    packages = web_archive.write_archives(pages[1].where("page_id > 99"), str(tmp_path / "none"))
    assert web_archive.read_archives(packages).count() == 0


def test_directory_of_plain_and_wide_packages(monkeypatch):
    def directory(limit: int | None) -> dict[str, bytes]:
        if limit is not None:  # has the library write ZIP64 structures for small members
            monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
            monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            package.comment = b"note"
            for name in ("a", "dir/b"):
                package.writestr(name, name.encode() * 50)
            package.writestr("packed", "x" * 99, zipfile.ZIP_DEFLATED)
        file = pa.BufferReader(out.getvalue())
        return {name: file.read_at(size, at) for name, (at, size) in web_archive.read_directory(file).items()}

    want = {"a": b"a" * 50, "dir/b": b"dir/b" * 50}
    assert directory(None) == want and directory(10) == want
    with pytest.raises(ValueError):
        web_archive.read_directory(pa.BufferReader(b"no package at all"))
