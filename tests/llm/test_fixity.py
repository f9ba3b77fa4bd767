"""The Merkle audit, against a comparison of all records."""

import gzip

from pyspark.sql import functions as F

from chainlens.llm import fixity

PART = r"/(part-\d+)"


def replica(spark, rows, path):
    fixity.write_warc(spark.createDataFrame(rows, "record_id string, url string, payload string").coalesce(1), str(path), F.lit("2025-03-01 12:00:00").cast("timestamp"))
    return fixity.read_records(spark, str(path), PART)


def bytes_of(path):
    return b"".join(gzip.open(p).read() for p in path.glob("part*"))


def test_finds_exactly_the_damage(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fixity, "FAN_OUT", 4)
    rows = [(f"r{i}", f"http://x/{i}", f"é page {i}\n" * (i % 30)) for i in range(400)] + [(None, None, None), ("twice", "u", "same"), ("twice", "u", "same")]
    bad = [(a, b, c.replace("page 7\n", "pagE 7\n") if c else c) for a, b, c in rows if a not in ("r100", "r399")]
    bad.insert(50, ("new", "u", "WARC/1.0 inside"))
    bad.remove(("twice", "u", "same"))
    first, second = replica(spark, rows, tmp_path / "a"), replica(spark, bad, tmp_path / "b")
    text = bytes_of(tmp_path / "a")
    for r in first.where("record_id <> ''").collect():
        assert text[r["offset"] :].startswith(f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <{r['record_id']}>\r\nWARC-Date: 2025-03-01T12:00:00Z\r\n".encode())
    found = {r["record_id"]: r["damage"] for r in fixity.audit(first, second).collect()}
    assert found == {"r7": "differs", "r100": "only first", "r399": "only first", "new": "only second", "twice": "only first"}
    assert fixity.audit(first, first).count() == 0
    assert fixity.audit(first.limit(0), first.limit(0)).count() == 0
    assert fixity.audit(first.limit(0), first).select(F.count_distinct("damage")).first()[0] == 1


def test_records_end_where_their_length_says(spark, tmp_path):
    inner = "WARC/1.0\r\nWARC-Record-ID: <inner>\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
    rows = [("a", "u", "x"), ("b", "u", f"é {inner}WARC/1.0\r\n"), ("c", "u", ""), ("d", "u", f"{inner}end")]
    found = replica(spark, rows, tmp_path / "a").orderBy("offset").collect()
    assert [r["record_id"] for r in found] == ["a", "b", "c", "d"]
    text = bytes_of(tmp_path / "a")
    assert [r["offset"] for r in found] == [0, *[found[i]["offset"] + found[i]["size"] for i in range(3)]]
    assert found[-1]["offset"] + found[-1]["size"] == len(text)
    # made up for this test: a length that leads nowhere, so the next version line ends the record
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-00000").write_bytes(text.replace(b"Content-Length: 1\r\n", b"Content-Length: 9\r\n"))
    assert [r["record_id"] for r in fixity.read_records(spark, str(tmp_path / "bad"), PART).orderBy("offset").collect()] == ["a", "b", "c", "d"]


def test_one_loss_leaves_most_ranges_unvisited(spark, tmp_path):
    rows = [(f"r{i}", "u", f"page {i}") for i in range(5000)] + [("same", "u", "same")] * 3000
    first = replica(spark, rows, tmp_path / "a")
    second = replica(spark, rows[:700] + rows[701:], tmp_path / "b")
    assert 0 < fixity.suspects(first, second).count() < 500
    assert [(r["record_id"], r["damage"]) for r in fixity.audit(first, second).collect()] == [("r700", "only first")]
