"""Card documents load with their past races, and any element loads by its path.  All documents are made up for the test."""

from __future__ import annotations

import pytest

from furlong.plans import jobs

GOOD = """<?xml version="1.0" encoding="UTF-8"?>
<RaceCard>
<Race><RaceNumber>1</RaceNumber><Course><Surface><Value>d</Value></Surface></Course><Distance><PublishedValue>1 1/16M</PublishedValue></Distance>
<PurseUSA>abc</PurseUSA>
<Starters><PostPosition>4</PostPosition><Odds>5/2</Odds><Horse>own<HorseName> One &amp; Two </HorseName><Sire><HorseName>Old</HorseName></Sire></Horse>
<Jockey><FirstName>A</FirstName><LastName></LastName></Jockey>
<PastPerformance><RaceDate>2024-12-01</RaceDate><Track><TrackID>ZZA</TrackID></Track><Start><OfficialFinish>2</OfficialFinish>
<PointOfCall><PointOfCall>S</PointOfCall><Position>3</Position></PointOfCall><PointOfCall><PointOfCall>F</PointOfCall><LengthsBehind>1.5</LengthsBehind></PointOfCall></Start></PastPerformance>
<PastPerformance><Track><TrackID>ZZB</TrackID></Track></PastPerformance></Starters>
<Starters><Horse><HorseName>Three</HorseName></Horse></Starters><WagerType>EX</WagerType><WagerType> </WagerType><WagerType>EX</WagerType></Race>
<Race><Starters><Horse><HorseName>Lost</HorseName></Horse></Starters></Race>
<Race><RaceNumber>3</RaceNumber></Race>
<Race/></RaceCard>"""
NAME = "SIMD20250103ZZA_USA.xml"


@pytest.fixture(scope="module")
def files(spark):
    rows = [(NAME, GOOD), (NAME, GOOD), ("cut", GOOD[:700]), ("cut late", GOOD[:-5]), ("null", None), ("empty", " "), ("text", "hello")]
    return spark.createDataFrame(rows, "source_file string, content string")


def test_load_without_any_row_is_an_error(spark, tmp_path):
    bad = spark.createDataFrame([("cut", GOOD[:90])], "source_file string, content string")
    bad.write.parquet(str(tmp_path / "card_files.parquet"))
    with pytest.raises(RuntimeError, match="no card document"):
        jobs.load_card_files(spark, str(tmp_path))
