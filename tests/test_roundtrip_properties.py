"""Position rows survive encoding to feed messages and decoding again.

All rows are made up by the generator for the test.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from transitpulse import schemas
from transitpulse.operators import decode, history
from transitpulse.sources import tables

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, tzinfo=UTC)

doubles = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64))
texts = st.one_of(st.none(), st.text(max_size=8))
instants = st.one_of(st.none(), st.integers(0, 10**13).map(lambda us: T0 + dt.timedelta(microseconds=us)))
rows = st.lists(
    st.tuples(
        st.sampled_from(["reset", "update", "remove"]),
        texts, texts, doubles, texts, st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)), texts,
        doubles, doubles, doubles, instants, texts, texts, texts,
    ),
    max_size=15,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows)
def test_encode_then_decode_is_identity(spark, rows):
    data = []
    for seq, (event, id_, type_, bearing, status, stop_seq, label, lat, lon, speed, updated, route, stop, trip) in enumerate(rows):
        data.append((seq, T0, event, id_, type_, bearing, status, stop_seq, label, lat, lon, [lon, lat], speed, updated, route, stop, trip))
    log = spark.createDataFrame(data, schemas.POSITION_LOG)
    back = decode.decode_positions(history.encode_positions(log), ["seq"]).collect()
    assert len(back) == len(rows)

    def norm(ts):
        return None if ts is None else (ts if ts.tzinfo else ts.replace(tzinfo=UTC))

    for r in back:
        src = data[r.seq]
        if src[2] == "remove":
            assert (r.event, r.id, r.type) == ("remove", src[3], src[4])
            assert r.latitude is None and r.label is None and r.trip is None and r.updated_at is None
            continue
        got = (r.event, r.id, r.type, r.bearing, r.current_status, r.current_stop_sequence, r.label,
               r.latitude, r.longitude, r.coordinates, r.speed, norm(r.updated_at), r.route, r.stop, r.trip)
        assert got == tuple(src[2:13]) + (norm(src[13]),) + tuple(src[14:])


def test_encoding_does_not_parse_what_it_has_written(spark, sf_dir):
    messages = history.encode_positions(tables.position_log(spark, sf_dir))
    assert "parse_json" not in messages._jdf.queryExecution().toString()
