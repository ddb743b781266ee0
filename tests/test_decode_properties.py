"""Random feed messages decode as a plain Python decoder of the same rules says.

All messages are made up by the generator for the test.
"""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from transitpulse.operators import decode

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, tzinfo=UTC)

texts = st.one_of(st.none(), st.text(max_size=6))
numbers = st.one_of(st.none(), st.integers(-500, 500), st.floats(-500, 500, allow_nan=False, allow_infinity=False))
wrong_kind = numbers.map(lambda n: None if n is None else str(n))
instants = st.one_of(
    st.none(),
    st.builds(
        lambda s, off: (T0 + dt.timedelta(seconds=s)).astimezone(dt.timezone(dt.timedelta(hours=off))).isoformat(),
        st.integers(0, 10**6),
        st.integers(-5, 5),
    ),
)


def maybe(strategy):
    """A field value, or the marker for a missing field."""
    return st.one_of(st.just("<missing>"), strategy)


def _obj(**fields):
    return st.fixed_dictionaries({k: maybe(v) for k, v in fields.items()}).map(
        lambda d: {k: v for k, v in d.items() if v != "<missing>"}
    )


relationship = st.one_of(st.none(), st.fixed_dictionaries({"data": st.one_of(st.none(), _obj(id=texts))}))
resource = _obj(
    id=texts,
    type=texts,
    attributes=st.one_of(
        st.none(),
        _obj(
            bearing=st.one_of(numbers, wrong_kind),
            current_status=texts,
            current_stop_sequence=st.one_of(st.none(), st.integers(-10, 10), st.integers(-10, 10).map(str)),
            label=texts,
            latitude=numbers,
            longitude=st.one_of(numbers, wrong_kind),
            speed=numbers,
            updated_at=instants,
        ),
    ),
    relationships=st.one_of(st.none(), _obj(route=relationship, stop=relationship, trip=relationship)),
)
payload = st.one_of(
    resource,
    st.lists(st.one_of(resource, st.integers(), st.none()), max_size=4),
    st.none(),
    resource.map(json.dumps),
)
envelope = st.fixed_dictionaries(
    {"event": st.sampled_from(["reset", "update", "remove", "Update", "add", None]), "data": payload}
)
messages = st.lists(st.one_of(envelope.map(json.dumps), st.just("{oops")), max_size=12)


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _text(v):
    return v if isinstance(v, str) else None


def _rel(rels, name):
    data = (rels.get(name) or {}).get("data") if isinstance(rels.get(name), dict) else None
    return _text(data.get("id")) if isinstance(data, dict) else None


def _expected(values):
    rows = set()
    for offset, value in enumerate(values):
        try:
            env = json.loads(value)
        except ValueError:
            continue
        if not isinstance(env, dict) or env.get("event") not in ("reset", "update", "remove"):
            continue
        data = env.get("data")
        elements = list(enumerate(data)) if isinstance(data, list) else [(0, data)] if isinstance(data, dict) else []
        for pos, res in elements:
            if not isinstance(res, dict):
                continue
            attrs = res.get("attributes") if isinstance(res.get("attributes"), dict) else {}
            rels = res.get("relationships") if isinstance(res.get("relationships"), dict) else {}
            seq = attrs.get("current_stop_sequence")
            when = attrs.get("updated_at")
            rows.add(
                (
                    offset,
                    pos,
                    env["event"],
                    _text(res.get("id")),
                    _text(res.get("type")),
                    _num(attrs.get("bearing")),
                    _text(attrs.get("current_status")),
                    seq if isinstance(seq, int) and not isinstance(seq, bool) else None,
                    _text(attrs.get("label")),
                    _num(attrs.get("latitude")),
                    _num(attrs.get("longitude")),
                    _num(attrs.get("speed")),
                    dt.datetime.fromisoformat(when).astimezone(UTC) if isinstance(when, str) else None,
                    _rel(rels, "route"),
                    _rel(rels, "stop"),
                    _rel(rels, "trip"),
                )
            )
    return rows


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=messages)
def test_decode_matches_the_rules(spark, values):
    rows = [(v.encode(), "t", 0, i, T0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp")
    got = set()
    for r in decode.decode_positions(df, ["offset"]).collect():
        when = r.updated_at.replace(tzinfo=UTC) if r.updated_at is not None else None
        got.add(
            (r.offset, r.pos, r.event, r.id, r.type, r.bearing, r.current_status, r.current_stop_sequence, r.label,
             r.latitude, r.longitude, r.speed, when, r.route, r.stop, r.trip)
        )
    assert got == _expected(values)
