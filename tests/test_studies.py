"""Study-file jobs against a plain-Python parse of every file, done line by line."""

import datetime as dt
import hashlib
from zoneinfo import ZoneInfo

from roadops.plans import studies
from roadops.sources.tables import read_table

CENTRAL = ZoneInfo("America/Chicago")
VOL = ["NB", "EB", "WB", "SB", "THRUS", "LTS"]
STACK = ["SB", "WB", "EB", "NB"]


def _eligible(path, marker):
    folder = path.rsplit("/", 1)[0]
    return marker in path.upper() and "PROCESSED" not in folder.upper()


def _kind(path):
    up = path.upper()
    for k, m in (("vol", "VOL.CSV"), ("spd", "SPD.CSV"), ("cls", "CLS.CSV")):
        if m in up:
            return k
    return None


def _f2(line):
    parts = line.split(",")
    return parts[1].replace("'", "").strip() if len(parts) > 1 else None


def _int(s):
    try:
        return int(s.strip())
    except (ValueError, AttributeError):
        return None


def _time(d, t):
    try:
        wall = dt.datetime.strptime(f"{d.strip()} {t.strip()}", "%m/%d/%Y %I:%M %p")
    except (ValueError, AttributeError):
        return None
    return wall.replace(tzinfo=CENTRAL).astimezone(dt.timezone.utc)


def _parts(u):
    if u is None:
        return (None, None, None, None, None, None)
    return (u.replace(tzinfo=None), u.year, u.month, u.day, u.weekday(), u.strftime("%H:%M"))


def _iso(u):
    return u.strftime("%Y-%m-%dT%H:%M:%S+00:00") if u else ""


def _get(cells, i):
    return cells[i] if i is not None and i < len(cells) else None


def _last(names, n):
    return max((i for i, x in enumerate(names) if x == n), default=None)


def parse_volume(path, content):
    lines = content.replace("\r\n", "\n").split("\n")
    h = next((i for i, line in enumerate(lines) if "Date,Time" in line), None)
    if h is None:
        return None
    data_file, site = _f2(lines[0]), _f2(lines[1])
    names = [n.strip() for n in lines[h].split(",")]
    out, hasher = [], hashlib.sha1()
    for line in lines[h + 1:]:
        if len(line) < 4:
            continue
        cells = line.split(",")
        u = _time(_get(cells, _last(names, "Date")), _get(cells, _last(names, "Time")))
        total = _get(cells, _last(names, "Total"))
        for ch in VOL:
            if ch not in names:
                continue
            text = _get(cells, _last(names, ch))
            hasher.update((_iso(u) + (data_file or "") + (text or "")).encode())
            out.append((hasher.hexdigest(), data_file, site, *_parts(u),
                        _int(total if total not in (None, "") else text), ch, _int(text)))
    return out


def parse_sections(path, content):
    lines = [line for line in content.replace("\r\n", "\n").split("\n") if len(line) >= 4]
    if not any("Date,Time" in line for line in content.split("\n")):
        return None
    data_file, site = _f2(content.replace("\r\n", "\n").split("\n")[0]), _f2(content.replace("\r\n", "\n").split("\n")[1])
    sections, cur, header = {}, None, None
    for line in lines:
        if "CHANNEL" in line.upper():
            cur, header = _f2(line), None
            if cur in STACK:
                sections[cur] = []
            continue
        if "Date,Time" in line:
            header = [n.strip() for n in line.split(",")]
            continue
        if cur in STACK and header is not None:
            sections[cur].append((header, line.split(",")))
    out, hasher = [], hashlib.sha1()
    for ch in STACK:
        for names, cells in sections.get(ch, []):
            d = _get(cells, _last(names, "Date"))
            if d is None or d.strip() == "":
                continue
            u = _time(d, _get(cells, _last(names, "Time")))
            bins = [i for i, n in enumerate(names) if n not in ("Date", "Time", "Total")][:13]
            bins += [None] * (13 - len(bins))
            hasher.update((_iso(u) + (data_file or "") + ch).encode())
            out.append((hasher.hexdigest(), data_file, site, *_parts(u), _int(_get(cells, _last(names, "Total"))), ch,
                        *[_int(_get(cells, i)) for i in bins]))
    return out


def _want(files, marker, parser):
    rows = []
    for f in files:
        if _eligible(f["path"], marker):
            rows += parser(f["path"], f["content"]) or []
    return sorted(rows, key=repr)


def _got(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_volume_speed_class_match_python_parse(spark, mid_dir, odd_dir):
    for d in (mid_dir, odd_dir):
        files = read_table(spark, d, "study_files").collect()
        assert _got(studies.study_volume_rows(spark, d)) == _want(files, "VOL.CSV", parse_volume)
        assert _got(studies.study_speed_rows(spark, d)) == _want(files, "SPD.CSV", parse_sections)
        assert _got(studies.study_class_rows(spark, d)) == _want(files, "CLS.CSV", parse_sections)


def test_inventory_and_daily_volume(spark, mid_dir):
    files = read_table(spark, mid_dir, "study_files").collect()
    want = sorted((f["path"], _kind(f["path"]), _f2(f["content"].split("\n")[0]), _f2(f["content"].split("\n")[1]),
                   "Date,Time" in f["content"]) for f in files
                  if _kind(f["path"]) and "PROCESSED" not in f["path"].rsplit("/", 1)[0].upper())
    assert _got(studies.inventory(spark, mid_dir)) == want
    vol = _want(files, "VOL.CSV", parse_volume)
    seen, agg = set(), {}
    for r in vol:
        k = (r[1], r[3], r[10])
        if k in seen:
            continue
        seen.add(k)
        day = r[3].replace(tzinfo=dt.timezone.utc).astimezone(CENTRAL).date() if r[3] else None
        g = agg.setdefault((r[2], day, r[10]), [0, None])
        g[0] += 1
        if r[11] is not None:
            g[1] = (g[1] or 0) + r[11]
    want_daily = sorted(((k[0], k[1], k[2], v[0], v[1]) for k, v in agg.items()), key=repr)
    assert _got(studies.study_site_daily_volume(spark, mid_dir)) == want_daily


def test_master_merge_numbers_batch_first(spark, mid_dir):
    merged = studies.study_master_merge(spark, mid_dir).collect()
    ids = sorted(r["TRAFFIC_STUDY_COUNT_ID"] for r in merged)
    assert ids == list(range(1, len(merged) + 1))
    files = read_table(spark, mid_dir, "study_files").collect()
    cutoff = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    batch = _want([f for f in files if f["modified_at"].replace(tzinfo=dt.timezone.utc) >= cutoff], "VOL.CSV", parse_volume)
    old = _want([f for f in files if f["modified_at"].replace(tzinfo=dt.timezone.utc) < cutoff], "VOL.CSV", parse_volume)
    batch_ids = {r[0] for r in batch}
    want = sorted(batch + [r for r in old if r[0] not in batch_ids], key=repr)
    assert sorted((tuple(r)[:-1] for r in merged), key=repr) == want
    first = {tuple(r)[:-1] for r in merged if r["TRAFFIC_STUDY_COUNT_ID"] <= len(batch)}
    assert sorted(first, key=repr) == sorted(set(batch), key=repr)


def test_us_time_parsing_edges(spark):
    from roadops.functions.times import parse_us_wall_clock
    df = spark.createDataFrame([("5/27/2024", "12:00 AM"), ("5/27/2024", "12:15 PM"), ("2/30/2024", "1:00 AM"),
                                ("", "1:00 AM"), ("5/27/2024", "13:00 PM"), (" 5/27/2024", "1:05 pm")], "d string, t string")
    got = [r[0] for r in df.select(parse_us_wall_clock("d", "t").cast("string")).collect()]
    assert got == ["2024-05-27 00:00:00", "2024-05-27 12:15:00", None, None, None, "2024-05-27 13:05:00"]


def test_one_output_file_per_input_file(spark, mid_dir):
    import glob
    import os
    import tempfile
    from urllib.parse import unquote

    from roadops.sources.study_files import VOLUME_COLUMNS
    parsed = studies.parse_volume(read_table(spark, mid_dir, "study_files")).rows
    out = os.path.join(tempfile.mkdtemp(prefix="study-out-"), "volume")
    studies.write_per_input_file(parsed, ("_pos", "_ord"), VOLUME_COLUMNS, out)
    folders = glob.glob(os.path.join(out, "study_year=*", "source_file=*"))
    files = {r.path.lstrip("/") for r in parsed.select("path").distinct().collect()}
    assert {unquote(f.rsplit("=", 1)[1]) for f in folders} == files
    assert all(len(glob.glob(os.path.join(f, "*.csv"))) == 1 for f in folders)
    back = spark.read.option("header", True).csv(out)
    assert back.count() == parsed.count()


def test_publish_master_keeps_a_dated_copy(spark, mid_dir):
    import os
    import tempfile
    root = tempfile.mkdtemp(prefix="master-")
    old_path = os.path.join(root, "master-v1")
    merged = studies.study_master_merge(spark, mid_dir)
    merged.write.parquet(old_path)
    studies.publish_master(merged, old_path, os.path.join(root, "archive-2024-07-01"), os.path.join(root, "master-v2"))
    assert spark.read.parquet(os.path.join(root, "archive-2024-07-01")).count() == merged.count()
    assert spark.read.parquet(os.path.join(root, "master-v2")).count() == merged.count()
