"""Streaming ingestion from a drop folder, restarted between drops."""

import os

from inciforge.streaming import jobs
from tests.conftest import rows


def _drop(folder, rel, content: bytes, mtime):
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(content)
    os.utime(path, (mtime, mtime))


def test_drop_folder_stream_processes_each_file_once(spark, scratch):
    landing = f"{scratch}/landing"
    # made-up supplier files
    _drop(landing, "lot1/acme.csv", "Nom;Prix\nGlycérine;12,50 €/kg\n".encode(), 1_700_000_000)
    _drop(landing, "lot1/broken.csv", b"just a title line\n", 1_700_000_100)
    _drop(landing, "lot1/empty.csv", b"", 1_700_000_150)
    q = dict(output_dir=f"{scratch}/out", rejects_dir=f"{scratch}/rej", checkpoint=f"{scratch}/ck")
    jobs.ingest_catalogue_stream(jobs.catalogue_files_stream(spark, landing), landing, **q)
    _drop(landing, "lot2/beta.csv", b"name,price\nWater,1\nOil,2\n", 1_700_000_200)
    jobs.ingest_catalogue_stream(jobs.catalogue_files_stream(spark, landing), landing, **q)
    jobs.ingest_catalogue_stream(jobs.catalogue_files_stream(spark, landing), landing, **q)
    got = rows(jobs.read_stream_output(spark, f"{scratch}/out"), "path", "line_no", "supplier", "ingredient_name", "price_raw")
    assert got == [("lot1/acme.csv", 2, "acme", "Glycérine", "12,50 €/kg"),
                   ("lot2/beta.csv", 2, "beta", "Water", "1"), ("lot2/beta.csv", 3, "beta", "Oil", "2")]
    rej = rows(jobs.read_stream_output(spark, f"{scratch}/rej"))
    assert rej == [("lot1/broken.csv", "no delimiter in first line")]
