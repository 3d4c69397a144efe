"""Late messages count in their own window; payloads must be one valid JSON value."""

from quarry.operators.forecasts import flatten_slots


def test_text_after_a_payload_makes_it_invalid(spark):
    # Made-up payloads, all but the first deliberately broken.
    good = '{"list": [{"dt_txt": "2024-01-02 03:00:00", "main": {"temp_min": "1.5"}, "weather": []}]}'
    rows = [(1, good), (2, good + " more"), (3, good + "}"), (4, good + "," + good), (5, None), (6, good[:-3])]
    assert {r.payload_id for r in flatten_slots(spark.createDataFrame(rows, "payload_id bigint, body string")).collect()} == {1}
