"""Small inputs built for the tests."""

SENSOR_LINES = [
    "sensor_1,1547718199,35.8",
    "sensor_6,1547718201,15.4",
    "sensor_7,1547718202,6.7",
    "sensor_10,1547718205,38.1",
    "sensor_1,1547718207,37.9",
    "sensor_1,1547718208,32.4",
    "sensor_1,1547718209,39",
]

MIN = -1.7976931348623157e308


def sensor_readings(spark):
    """The seven readings with seq 1..7 and one arrival batch each."""
    rows = []
    for i, line in enumerate(SENSOR_LINES, start=1):
        sid, ts, temp = line.split(",")
        rows.append((i, i, sid, int(ts), float(temp)))
    return spark.createDataFrame(rows, "seq long, batch long, id string, timestamp long, temperature double")
