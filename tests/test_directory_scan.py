import pytest
from pyspark.sql.classic.dataframe import DataFrame

from patchlake.sources import mirror
from patchlake.sources.mirror import scan_record_dir


def test_paths_are_relative_to_the_scanned_folder(spark, tmp_path):
    root = tmp_path / "cves" / "my mirror" / "cves"
    names = ["a.json", "cves/2021/20 xxx/b+c%20.json", "my mirror/cves/é.json"]
    for name in names:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(name)
    (root / "notes.txt").write_text("not a record")
    (root / "my mirror" / "empty+ file.json").write_text("")
    for given in (str(root), f"{root}/"):
        assert sorted((r.path, r.raw) for r in scan_record_dir(spark, given).collect()) == sorted([*((n, n) for n in names), ("my mirror/empty+ file.json", "")])


def test_folders_are_listed_and_read_by_tasks(spark, tmp_path, monkeypatch):
    for k in range(60):
        (tmp_path / f"{k % 7}" / f"{k % 3}").mkdir(parents=True, exist_ok=True)
        (tmp_path / f"{k % 7}" / f"{k % 3}" / f"{k}.json").write_text(str(k))
    for hidden in ("_new/a.json", ".git/a.json", "0/.a.json"):
        (tmp_path / hidden).parent.mkdir(exist_ok=True)
        (tmp_path / hidden).write_text("hidden")
    (tmp_path / "latin.json").write_bytes(b"\xe9")
    want = {f"{k % 7}/{k % 3}/{k}.json": str(k).encode() for k in range(60)} | {"latin.json": b"\xe9"}
    by_source = mirror._scan_by_source(spark, str(tmp_path), str(tmp_path))
    monkeypatch.setattr(DataFrame, "inputFiles", lambda self: pytest.fail("the driver lists all files"))
    for found in (scan_record_dir(spark, str(tmp_path)), by_source):
        assert {r.path: bytes(r.raw) for r in found.select("path", found.raw.cast("binary").alias("raw")).collect()} == want
