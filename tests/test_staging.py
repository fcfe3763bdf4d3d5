"""Typed staging of raw JSON Lines with rejected lines set aside.

All lines below are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from encore.plans.staging import StagingRun, key_profile
from encore.plans.warehouse import Warehouse
from encore.sources.json_lines import parse_log_lines, parse_song_files

PATHS = list(enumerate(["$['artist']", "$['auth']", "$['firstName']", "$['gender']", "$['itemInSession']",
                        "$['lastName']", "$['length']", "$['level']", "$['location']", "$['method']",
                        "$['page']", "$['registration']", "$['sessionId']", "$['song']", "$['status']",
                        "$['ts']", "$['userAgent']", "$['userId']"], start=1))


def good(**over):
    rec = {"artist": "Pavement", "auth": "Logged In", "firstName": "Sylvie", "gender": "F", "itemInSession": 0,
           "lastName": "Cruz", "length": 99.16036, "level": "free", "location": "Klamath Falls, OR",
           "method": "PUT", "page": "NextSong", "registration": 1541077528796.0, "sessionId": 438,
           "song": "Mercy", "status": 200, "ts": 1541990258796, "userAgent": "\"Mozilla/5.0\"", "userId": "10"}
    rec.update(over)
    return json.dumps(rec)


LINES = [
    good(),                                                        # 1 plain
    good(userId=10),                                               # 2 bare number
    good(userId=""),                                               # 3 empty string -> null
    good(userId="abc"),                                            # 4 bad value
    good()[:40],                                                   # 5 truncated
    good() + good(),                                               # 6 two objects
    "   ",                                                         # 7 blank: skipped
    good(ts="1541990258796", sessionId=" 438 "),                   # 8 quoted numbers
    good().replace("itemInSession", "iteminSession"),              # 9 misspelled key -> null
    json.dumps({k: v for k, v in json.loads(good()).items() if k != "location"}),  # 10 missing key
    good(deviceHint={"os": "x"}),                                  # 11 extra key ignored
    good(itemInSession=1.5),                                       # 12 fraction for INT
    good(status=99999999999),                                      # 13 overflow
    "not json at all",                                             # 14 junk
    good(firstName="Dungoé"),                                 # 15 unicode
]


@pytest.fixture(scope="module")
def parsed(spark):
    lines = spark.createDataFrame([("f1.json", i + 1, line) for i, line in enumerate(LINES)],
                                  "src_file STRING, line_no INT, line STRING")
    return {r["line_no"]: r for r in parse_log_lines(lines, PATHS).collect()}


def test_reasons(parsed):
    reasons = {n: r["reason"] for n, r in parsed.items()}
    assert 7 not in reasons
    assert reasons == {1: None, 2: None, 3: None, 4: "bad_value", 5: "malformed", 6: "malformed", 8: None,
                       9: None, 10: None, 11: None, 12: "bad_value", 13: "bad_value", 14: "malformed", 15: None}


def test_values(parsed):
    assert parsed[1]["user_id"] == 10 and parsed[2]["user_id"] == 10 and parsed[3]["user_id"] is None
    assert parsed[1]["registration"] == "1541077528796.0"  # numbers keep their JSON text
    assert parsed[8]["ts"] == 1541990258796 and parsed[8]["session_id"] == 438
    assert parsed[9]["item_session"] is None and parsed[1]["item_session"] == 0
    assert parsed[10]["location"] is None
    assert parsed[1]["user_agent"] == '"Mozilla/5.0"'
    assert parsed[15]["first_name"] == "Dungoé"
    assert parsed[1]["length"] == 99.16036


def test_strict_mode_fails_and_appends_nothing(spark):
    lines = spark.createDataFrame([("f1.json", i + 1, line) for i, line in enumerate(LINES)],
                                  "src_file STRING, line_no INT, line STRING")
    run = StagingRun(Warehouse(spark, buckets=4).reset())
    with pytest.raises(Exception, match="rejected line"):
        run.stage_events(lines, PATHS, strict=True)
    assert run.warehouse.table("staging_events").count() == 0
    run.stage_events(lines, PATHS)
    assert run.warehouse.table("staging_events").count() == 8
    assert run.quarantine("log_lines").count() == 6
    ids = run.warehouse.table("staging_events").agg(F.countDistinct("event_id"), F.min("event_id")).first()
    assert ids[0] == 8 and ids[1] >= 0


def test_song_files(spark):
    song = {"num_songs": 1, "artist_id": "AR1", "artist_latitude": None, "artist_longitude": None,
            "artist_location": "", "artist_name": "Line Renaud", "song_id": "SO1",
            "title": "Der Kleine Dompfaff", "duration": 152.92036, "year": 0}
    two = json.dumps(song) + "\n" + json.dumps(dict(song, song_id="SO2", year="2001"))
    files = spark.createDataFrame([
        ("a/b/x.json", two), ("a/y.json", ""), ("a/z.json", json.dumps(song)[:30]),
        ("a/w.json", json.dumps({k: v for k, v in song.items() if k != "artist_location"})),
        ("a/v.json", json.dumps(dict(song, year=1.5))),
    ], "src_file STRING, body STRING").withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))
    rows = parse_song_files(files).collect()
    by = {(r["src_file"], r["line_no"]): r for r in rows}
    assert len(rows) == 5  # the empty body holds no lines
    assert by[("a/b/x.json", 2)]["year"] == 2001 and by[("a/b/x.json", 1)]["artist_location"] == ""
    assert by[("a/z.json", 1)]["reason"] == "malformed"
    assert by[("a/w.json", 1)]["reason"] is None and by[("a/w.json", 1)]["artist_location"] is None
    assert by[("a/v.json", 1)]["reason"] == "bad_value"


def test_key_profile(spark):
    lines = spark.createDataFrame([(x,) for x in [
        '{"a": "x", "b": 1}', '{"a": null, "b": 2.5}', '{"a": true, "B": [1]}', "junk", '{"a": 1}{"a": 2}', ""]],
        "line STRING")
    got = {r["json_key"]: tuple(r)[1:] for r in key_profile(lines).collect()}
    assert got == {"a": (3, 1, 0, 1, 1), "b": (2, 0, 2, 0, 0), "B": (1, 0, 0, 0, 1)}
