"""Chart documents load element by element; broken ones are reported.  All documents here are made up for the test."""

from __future__ import annotations

from furlong.sources.chart_xml import read_chart_documents

GOOD = """<?xml version="1.0" encoding="UTF-8"?>
<CHART RACE_DATE="2025-01-03"><TRACK><CODE> ZZA </CODE></TRACK>
<RACE NUMBER="1"><SURFACE>D</SURFACE><PURSE>abc</PURSE>
<ENTRY><NAME>DH-One  Two</NAME><POST_POS>4</POST_POS><OFFICIAL_FIN>1</OFFICIAL_FIN><JOCKEY><FIRST_NAME>A</FIRST_NAME><MIDDLE_NAME></MIDDLE_NAME></JOCKEY>
<POINT_OF_CALL WHICH="STR"><LENGTHS>0.5</LENGTHS></POINT_OF_CALL><POINT_OF_CALL WHICH="FINAL"/></ENTRY>
<ENTRY><n>Three &amp; Four</n></ENTRY></RACE>
<RACE><ENTRY><NAME>Lost</NAME></ENTRY></RACE>
<RACE NUMBER="3"><ENTRY><NAME>Last</NAME></ENTRY></RACE></CHART>"""


def test_documents_load_and_broken_ones_are_reported(spark):
    files = [("good", GOOD), ("good", GOOD), ("cut", GOOD[:420]), ("cut late", GOOD[:-12]), ("null", None), ("empty", "")]
    read = read_chart_documents(spark.createDataFrame(files, "source_file string, content string"))
    rows = {(r.race_seq, r.entry_seq): r for r in read.rows.collect()}
    assert read.rows.count() == 3 and set(rows) == {(1, 1), (1, 2), (3, 1)}
    first, second = rows[1, 1], rows[1, 2]
    assert (first.track_code, first.race_date, first.race_number, first.surface, first.purse) == ("ZZA", "2025-01-03", 1, "D", None)
    assert (first.horse_name, first.post_pos, first.official_fin, first.jockey_first, first.jockey_middle) == ("DH-One  Two", 4, 1, "A", None)
    assert [tuple(p) for p in first.points_of_call] == [("STR", 0.5), ("FINAL", None)]
    assert second.horse_name == "Three & Four" and second.points_of_call == []
    reports = {(r.source_file, r.race_seq) for r in read.unreadable.collect()}
    assert reports == {("good", 2), ("cut", None), ("cut late", None), ("null", None), ("empty", None)}
