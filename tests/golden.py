"""A hand-sized lake with every case the zone jobs must get right.

All names, e-mails and serial numbers are made up for the tests.

customer_landing: an exact duplicate (Ann), null consent (Bo), absent consent
(Cy), consent 0 (Di), no readings (Ed), a shared device (Di and Flo), no
e-mail (Gus).
accelerometer_landing: a reading before consent, a non-consenting user, a
lower-case ``timestamp`` key, a null user, an e-mail in the wrong case, an
unknown user.
steptrainer_landing: the shared device, a non-consenting owner, an owner with
no readings, a time off by one, a null time, an unknown and a null serial.
"""

CUSTOMER_LINES = [
    '{"customerName":"Ann","email":"ann@example.com","phone":"5550100","birthDay":"1950-01-01","serialNumber":"SN-A","registrationDate":100,"lastUpdateDate":200,"shareWithResearchAsOfDate":1000}',
    '{"customerName":"Ann","email":"ann@example.com","phone":"5550100","birthDay":"1950-01-01","serialNumber":"SN-A","registrationDate":100,"lastUpdateDate":200,"shareWithResearchAsOfDate":1000}',
    '{"customerName":"Bo","email":"bo@example.com","serialNumber":"SN-B","shareWithResearchAsOfDate":null,"shareWithPublicAsOfDate":1000}',
    '{"customerName":"Cy","email":"cy@example.com","serialNumber":"SN-C"}',
    '{"customerName":"Di","email":"di@example.com","serialNumber":"SN-D","shareWithResearchAsOfDate":0}',
    '{"customerName":"Ed","email":"ed@example.com","serialNumber":"SN-E","shareWithResearchAsOfDate":1000}',
    '{"customerName":"Flo","email":"flo@example.com","serialNumber":"SN-D","shareWithResearchAsOfDate":5000}',
    '{"customerName":"Gus","serialNumber":"SN-G","shareWithResearchAsOfDate":1000}',
]

ACCELEROMETER_LINES = [
    '{"user":"ann@example.com","timeStamp":2000,"x":1.0,"y":0.0,"z":-1.0}',
    '{"user":"ann@example.com","timeStamp":500,"x":2.0,"y":0.0,"z":-1.0}',
    '{"user":"bo@example.com","timeStamp":2000,"x":3.0,"y":0.0,"z":-1.0}',
    '{"user":"di@example.com","timestamp":2000,"x":4.0,"y":0.5,"z":-1.0}',
    '{"user":"flo@example.com","timeStamp":6000,"x":5.0,"y":0.25,"z":-1.0}',
    '{"user":null,"timeStamp":2000,"x":6.0,"y":0.0,"z":-1.0}',
    '{"user":"ANN@example.com","timeStamp":2000,"x":7.0,"y":0.0,"z":-1.0}',
    '{"user":"zed@example.com","timeStamp":2000,"x":8.0,"y":0.0,"z":-1.0}',
]

STEPTRAINER_LINES = [
    '{"sensorReadingTime":2000,"serialNumber":"SN-A","distanceFromObject":10}',
    '{"sensorReadingTime":6000,"serialNumber":"SN-D","distanceFromObject":20}',
    '{"sensorReadingTime":2000,"serialNumber":"SN-B","distanceFromObject":30}',
    '{"sensorReadingTime":2000,"serialNumber":"SN-E","distanceFromObject":40}',
    '{"sensorReadingTime":2001,"serialNumber":"SN-A","distanceFromObject":50}',
    '{"sensorReadingTime":null,"serialNumber":"SN-A","distanceFromObject":60}',
    '{"sensorReadingTime":2000,"serialNumber":"SN-X","distanceFromObject":70}',
    '{"sensorReadingTime":2000,"serialNumber":null,"distanceFromObject":80}',
]

LINES = {"customer": CUSTOMER_LINES, "accelerometer": ACCELEROMETER_LINES, "steptrainer": STEPTRAINER_LINES}


def records_frame(spark, lines_by_source=None, arrived="2026-01-01 00:00:00"):
    """landing_records rows, one file per source."""
    from pyspark.sql import functions as F

    lines_by_source = lines_by_source or LINES
    rows = []
    for source, lines in lines_by_source.items():
        for i, body in enumerate(lines, start=1):
            rows.append((source, f"landing/{source}/dt=2026-01-01/part-0.json", i, body))
    df = spark.createDataFrame(rows, "source string, file_path string, line_no int, body string")
    return df.withColumn("arrived_at", F.to_timestamp(F.lit(arrived))).select(
        "source", "file_path", "line_no", "arrived_at", "body"
    )
