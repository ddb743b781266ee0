"""Hand-worked decoding cases. All messages are made up for the test."""

import datetime as dt

from transitpulse import schemas
from transitpulse.operators import decode

UTC = dt.timezone.utc

MESSAGES = [
    # 0: reset snapshot with two vehicles, the second without attributes
    '{"event":"reset","data":[{"id":"V1","type":"vehicle","attributes":{"latitude":42.35,"longitude":-71.06}},{"id":"V2","type":"vehicle"}]}',
    # 1: full update; bearing sent as text, stop relationship null, offset time
    '{"event":"update","data":{"id":"V1","type":"vehicle","attributes":{"bearing":"90","current_status":"STOPPED_AT",'
    '"current_stop_sequence":4,"label":"N\\u00ba 1001 ","latitude":42.36,"longitude":-71.06,"speed":null,'
    '"updated_at":"2024-01-01T23:30:05-05:00","extra":1},"relationships":{"route":{"data":{"id":"R1"}},'
    '"stop":{"data":null},"trip":{"data":{"id":"T1"}}}}}',
    # 2: removal
    '{"event":"remove","data":{"id":"V2","type":"vehicle"}}',
    # 3: unknown and mis-cased names
    '{"event":"add","data":{"id":"V3","type":"vehicle"}}',
    '{"event":"Update","data":{"id":"V3","type":"vehicle"}}',
    # 5: empty snapshot
    '{"event":"reset","data":[]}',
    # 6: junk and cut-off JSON
    "{oops",
    '{"event":"update","data":{"id":"V4"',
    # 8: data sent as a quoted string holding JSON
    '{"event":"update","data":"{\\"id\\":\\"V5\\"}"}',
    # 9: data null, and data missing
    '{"event":"update","data":null}',
    '{"event":"update"}',
    # 11: snapshot mixing a number, a null and objects
    '{"event":"reset","data":[1,{"id":"V6"},null,{"id":"V7"}]}',
    # 12: root is an array, not an object
    '[{"event":"update","data":{"id":"V8"}}]',
    # 13: null value
    None,
]


def _records(spark, values):
    rows = [
        (None if v is None else v.encode(), "t", 0, i, dt.datetime(2024, 1, 2, 4, 0, i, tzinfo=UTC))
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp")


def test_positions(spark):
    out = decode.decode_positions(_records(spark, MESSAGES), ["offset"]).collect()
    got = sorted((r.offset, r.pos, r.id) for r in out)
    assert got == [(0, 0, "V1"), (0, 1, "V2"), (1, 0, "V1"), (2, 0, "V2"), (11, 1, "V6"), (11, 3, "V7")]
    upd = next(r for r in out if r.offset == 1)
    assert upd.bearing is None and upd.current_stop_sequence == 4
    assert upd.label == "Nº 1001 "
    assert upd.updated_at.astimezone(UTC) == dt.datetime(2024, 1, 2, 4, 30, 5, tzinfo=UTC)
    assert (upd.route, upd.stop, upd.trip) == ("R1", None, "T1")
    assert upd.coordinates == [-71.06, 42.36]
    removal = next(r for r in out if r.offset == 2)
    assert removal.event == "remove" and removal.latitude is None and removal.coordinates == [None, None]
    assert out[0].asDict().keys() >= set(schemas.POSITION_COLUMNS)


def test_rejects(spark):
    out = {r.offset: r.reason for r in decode.reject_reasons(_records(spark, MESSAGES), ["offset"]).collect()}
    assert out == {
        3: "unknown_event",
        4: "unknown_event",
        6: "malformed",
        7: "malformed",
        8: "bad_payload",
        9: "bad_payload",
        10: "bad_payload",
        12: "malformed",
        13: "malformed",
    }


def test_invalid_utf8_is_malformed(spark):
    # Made-up bytes that are not UTF-8.
    rows = [(b'{"event":"update","data":{"id":"\xff"}}', "t", 0, 0, dt.datetime(2024, 1, 1, tzinfo=UTC))]
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp")
    assert [r.reason for r in decode.reject_reasons(df).collect()] == ["malformed"]
    assert decode.decode_positions(df).count() == 0


def test_envelope_keeps_data_kind(spark):
    env = decode.parse_envelope(_records(spark, MESSAGES), ["offset"])
    got = {r.offset: r.data for r in env.select("offset", env["json"].alias("data")).collect()}
    assert got[8] == '"{\\"id\\":\\"V5\\"}"'
    assert got[9] is None and got[10] is None and got[6] is None
    assert got[5] == "[]"


def test_non_numeric_numbers_are_not_numbers(spark):
    # Made-up messages: NaN and infinity sent as text, and a bare NaN token.
    values = [
        '{"event":"update","data":{"id":"A","attributes":{"latitude":"NaN","longitude":"Infinity","speed":1.5}}}',
        '{"event":"update","data":{"id":"B","attributes":{"latitude":NaN}}}',
    ]
    out = {r.id: r for r in decode.decode_positions(_records(spark, values)).collect()}
    assert out["A"].latitude is None and out["A"].longitude is None and out["A"].speed == 1.5
    # a bare NaN token is not JSON, so its message gives no row
    assert "B" not in out


def test_mistyped_field_inside_a_snapshot(spark):
    # Made-up snapshot whose first vehicle sends its bearing as text.
    values = ['{"event":"reset","data":[{"id":"A","attributes":{"bearing":"90","latitude":1.0}},{"id":"B"}]}']
    out = {r.id: r for r in decode.decode_positions(_records(spark, values)).collect()}
    assert set(out) == {"A", "B"}
    assert out["A"].bearing is None and out["A"].latitude == 1.0 and out["A"].pos == 0 and out["B"].pos == 1


def test_records_without_positions_can_stay(spark):
    records = _records(spark, MESSAGES)
    every = decode.decode_positions(records, ["offset"], every_record=True)
    assert {r.offset for r in every.collect()} == set(range(len(MESSAGES)))
    found = every.where("pos is not null").exceptAll(decode.decode_positions(records, ["offset"]))
    assert found.isEmpty()
    assert {r.offset for r in every.where("pos is null").collect()} == {3, 4, 5, 6, 7, 8, 9, 10, 12, 13}
