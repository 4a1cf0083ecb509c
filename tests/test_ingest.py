import datetime as dt
import io
import os
import tarfile
import zipfile

import pytest
from pyspark.sql import functions as F

from roomsense.plans import ingest as I
from roomsense.schema import LOG_FIELDS
from roomsense.sources.archives import read_members
from roomsense.sources.export import read_csv, write_csv
from roomsense.sources.logs import audit_logs, log_files, parse_logs
from tests.oracle import assert_same_rows

LANDED_SCHEMA = "path string, landed_at timestamp_ntz, size bigint, content binary"

# Made-up sensor logs for the tests.
LOG_A = (
    b"sensor export\n"
    b"date_time;device_id;tmp;CO2\n"
    b"2024-01-08 09:00:00;site-aq-e101;21.5;640\n"
    b"2024-01-08 09:10:00;site-aq-e101;21.75\n"
    b"2024-01-08 09:20:00;site-aq-e101;22.0;700;extra\n"
    b"2024-01-08 09:30:00;site-aq-e101;22.25;910\n"
)
LOG_B = (  # CRLF, reordered columns, blank lines, a Latin-1 byte, bad values
    b"Ger\xe4teexport\r\n"
    b"CO2;date_time;snr;device_id;hum;f_cnt\r\n"
    b"\r\n"
    b"500;2024-02-30 10:00:00; 4.5 ;s-aq-eu02;40.5;7\r\n"
    b"abc;2024-03-01 10:00:00;n/a;s-aq-eu02;;x\r\n"
    b"   \r\n"
    b"610;2024-03-01 11:00:00;;s-aq-eu02;41\r\n"
)
HEADER_ONLY = b"preamble\ndate_time;device_id\n"


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def _tar(members, mode):
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode=mode) as t:
        for name, data in members:
            info = tarfile.TarInfo(name)
            info.size = len(data)
            t.addfile(info, io.BytesIO(data))
        d = tarfile.TarInfo("nested/dir")
        d.type = tarfile.DIRTYPE
        t.addfile(d)
    return buf.getvalue()


def _landed():
    t0 = dt.datetime(2024, 3, 2, 8, 0, 0)
    files = [
        ("land/loose/a.dat", LOG_A),
        ("land/loose/empty.dat", b""),
        ("land/loose/header_only.dat", HEADER_ONLY),
        ("land/arch/one.zip", _zip([("x/log.dat", LOG_A), ("y/log2.dat", LOG_B)])),
        ("land/arch/two.zip", _zip([("x/log.dat", LOG_B)])),
        ("land/arch/three.tar", _tar([("deep/n/log.dat", LOG_A)], "w:")),
        ("land/arch/four.tar.gz", _tar([("log.dat", LOG_B)], "w:gz")),
        ("land/arch/five.tgz", _tar([("log.dat", LOG_A)], "w:gz")),
        ("land/arch/six.tar.bz2", _tar([("log.dat", LOG_B)], "w:bz2")),
        ("land/arch/broken.zip", _zip([("log.dat", LOG_A)])[:40]),
    ]
    return [(p, t0 + dt.timedelta(hours=i), len(c), bytearray(c)) for i, (p, c) in enumerate(files)]


def _brute_force(name, data, landed_at):
    """Straightforward per-line reading of one log, for comparison."""
    lines = [ln[:-1] if ln.endswith("\r") else ln for ln in data.decode("latin-1").split("\n")]
    if len(lines) < 2:
        return []
    header = lines[1].split(";")
    out = []
    for no, line in enumerate(lines[2:], start=3):
        if not line.strip():
            continue
        fields = line.split(";")
        if len(fields) > len(header):
            continue
        rec = {}
        for col, dtype in LOG_FIELDS:
            v = fields[header.index(col)] if col in header and header.index(col) < len(fields) else None
            v = v if v != "" else None
            rec[col] = _cast(v, col, dtype.simpleString())
        rec.update(src_file=name, src_line=no, landed_at=landed_at)
        out.append(rec)
    return out


def _cast(v, col, t):
    if v is None:
        return None
    try:
        if col == "date_time":
            return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S") if len(v) == 19 else None
        if t == "double":
            return float(v)
        if t in ("int", "bigint"):
            return int(v.strip())
        return v
    except ValueError:
        return None


@pytest.fixture(scope="module")
def landed(spark):
    return spark.createDataFrame(_landed(), LANDED_SCHEMA)


def test_log_example_gives_three_rows(spark):
    df = spark.createDataFrame([("a.dat", bytearray(LOG_A), dt.datetime(2024, 1, 9))], "src_file string, content binary, landed_at timestamp_ntz")
    rows = parse_logs(df).orderBy("src_line").collect()
    assert [r.src_line for r in rows] == [3, 4, 6]
    assert [r.CO2 for r in rows] == [640.0, None, 910.0]
    assert rows[0].hum is None and rows[0].tmp == 21.5


def test_ingest_matches_brute_force(spark, landed):
    readings, bad = I.ingest(landed)
    got = sorted((r.src_file, r.src_line, r.date_time, r.CO2, r.snr, r.hum, r.f_cnt, r.landed_at) for r in readings.collect())
    want = []
    for path, landed_at, _, content in _landed():
        data = bytes(content)
        if path.endswith("broken.zip"):
            continue
        if path.endswith(".zip"):
            with zipfile.ZipFile(io.BytesIO(data)) as z:
                members = [(f"{path}!{n}", z.read(n)) for n in z.namelist()]
        elif ".tar" in path or path.endswith(".tgz"):
            with tarfile.open(fileobj=io.BytesIO(data)) as t:
                members = [(f"{path}!{m.name}", t.extractfile(m).read()) for m in t if m.isfile()]
        else:
            members = [(path, data)]
        for name, body in members:
            for r in _brute_force(name, body, landed_at):
                want.append((r["src_file"], r["src_line"], r["date_time"], r["CO2"], r["snr"], r["hum"], r["f_cnt"], r["landed_at"]))
    assert got == sorted(want)
    assert [r.archive_path for r in bad.collect()] == ["land/arch/broken.zip"]


def test_same_member_names_stay_apart(spark, landed):
    members = I.unpack_archives(landed).where(F.col("member") == "x/log.dat").collect()
    assert sorted(r.archive_path for r in members) == ["land/arch/one.zip", "land/arch/two.zip"]
    assert all(r.size == len(r.content) for r in members)


def test_audit_counts_agree_with_ingest(spark, landed):
    logs, _ = log_files(landed)
    audit = {r.src_file: r for r in audit_logs(logs).collect()}
    assert audit["land/loose/empty.dat"].data_lines == 0
    assert audit["land/loose/header_only.dat"].rows == 0
    a = audit["land/loose/a.dat"]
    assert (a.data_lines, a.rows, a.long_rows, a.short_rows) == (4, 3, 1, 1)
    per_file = {r.src_file: r["count"] for r in parse_logs(logs).groupBy("src_file").count().collect()}
    for name, r in audit.items():
        assert r.data_lines == r.rows + r.long_rows
        assert per_file.get(name, 0) == r.rows


def test_landed_tables_audit_and_ingest_agree(spark, sf_small):
    audit = I.ingest_audit_job(spark, sf_small).agg(F.sum("rows")).first()[0]
    assert I.ingest_sensor_logs_job(spark, sf_small).count() == audit > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_csv_export_round_trip(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    assert assert_same_rows(I.export_table_csv_job(spark, d), I.EXPORT_TABLE_CSV_SQL, d) > 0


def test_split_by_floor_prefix_matches_sql(spark, sf_small):
    assert assert_same_rows(I.split_by_floor_prefix_job(spark, sf_small), I.SPLIT_BY_FLOOR_PREFIX_SQL, sf_small) > 0


def test_damaged_tar_is_an_error():
    whole = _tar([("a.dat", b"x" * 600), ("b.dat", b"y" * 600), ("c.dat", b"z" * 600)], "w")
    assert len(list(read_members("ok.tar", whole))) == 3
    second = 512 + 1024
    damaged = whole[:second] + b"#" * 512 + whole[second + 512 :]  # made-up damage
    for data in (whole[:second], whole[: second + 100], damaged):
        with pytest.raises(tarfile.ReadError):
            list(read_members("cut.tar", data))


def test_odd_lines_and_numbers(spark):
    text = b"made up\ndate_time;device_id;tmp;CO2\n2024-01-01 00:00:00;a;21.5d;NaN\n\t\n2024-01-01 00:01:00;a;2.1e1;12f\n"
    log = spark.createDataFrame([("x.dat", bytearray(text), dt.datetime(2024, 1, 2))], "src_file string, content binary, landed_at timestamp_ntz")
    rows = parse_logs(log).orderBy("src_line").collect()
    assert [(r.src_line, r.tmp, r.CO2) for r in rows] == [(3, None, None), (5, 21.0, None)]


def test_csv_keeps_empty_strings_and_nulls(spark, tmp_path):
    df = spark.createDataFrame([("", 1), (None, 2), ('a "b", c', 3)], "s string, n int")
    write_csv(df, str(tmp_path / "csv"))
    back = read_csv(spark, str(tmp_path / "csv"), df.schema)
    assert {r.n: r.s for r in back.collect()} == {1: "", 2: None, 3: 'a "b", c'}


def test_large_csv_export_is_read_by_many_tasks(spark, tmp_path):
    df = spark.range(1_000_000).select("id", F.repeat(F.lit("x\n"), 100).alias("text")).coalesce(1)
    write_csv(df, str(tmp_path / "csv"))
    back = read_csv(spark, str(tmp_path / "csv"), df.schema)
    rows = [r["count"] for r in back.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(rows) == 1_000_000 and max(rows) < 1_000_000
    assert back.where("length(text) = 200").agg(F.count_distinct("id")).first()[0] == 1_000_000
