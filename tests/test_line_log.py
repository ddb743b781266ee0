"""Capture files cut into lines, against the joined bytes cut in one go."""

import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from transitpulse import schemas
from transitpulse.operators.lines import cut_lines
from transitpulse.plans import captures

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def expected(files):
    """(capture_id, line_no) to (received_at, line) of (file_id, capture_id, received_at, body) rows."""
    sessions, found = {}, {}
    for file_id, capture, received, body in sorted({f[0]: f for f in files}.values()):
        whole, ends = sessions.setdefault(capture, (bytearray(), []))
        whole += body
        ends.append((len(whole), received))
    for capture, (whole, ends) in sessions.items():
        matches = re.finditer(rb"([^\r\n]*)(\r\n|\r|\n|\Z)", bytes(whole))
        for n, m in enumerate((m for m in matches if m.group()), 1):
            try:
                line = m.group(1).decode()
            except UnicodeDecodeError:
                line = None
            found[capture, n] = (next(at for end, at in ends if end >= m.end()), line)
    return found


def rows(df):
    utc = lambda t: t.astimezone(dt.timezone.utc)
    found = df.collect()
    result = {(r.capture_id, r.line_no): (utc(r.received_at), r.line) for r in found}
    assert len(result) == len(found)
    return result


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_stored_files(spark, request, folder):
    base = request.getfixturevalue(folder)
    table = pq.read_table(os.path.join(base, "capture_files.parquet")).to_pylist()
    files = [(r["file_id"], r["capture_id"], r["received_at"], r["body"]) for r in table]
    assert rows(captures.capture_files_to_lines(spark, base)) == expected(files)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from([b"a", b"\r", b"\n", b"\r\n", b"\xc3", b"\xa9", b" ", b"\x85", b"\x00"]), max_size=5), max_size=40))
def test_files_cut_anywhere(spark, bodies):
    files = [(3 * i, f"c{i % 5}", START + dt.timedelta(seconds=i), b"".join(b)) for i, b in enumerate(bodies)]
    assert rows(cut_lines(spark.createDataFrame(files + files[:2], schemas.CAPTURE_FILES))) == expected(files)
