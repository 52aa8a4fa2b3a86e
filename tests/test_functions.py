import datetime as dt
import ipaddress
import random

from pyspark.sql import functions as F

from trailsight.functions.ipaddr import is_private_ip
from trailsight.functions.timeparse import parse_event_time, parse_iso_instant


def _python_private(text):
    try:
        return ipaddress.ip_address(text).is_private
    except ValueError:
        return False


def test_event_time_parsing(spark):
    utc = dt.timezone.utc
    cases = {
        "2018-01-07T14:22:38Z": dt.datetime(2018, 1, 7, 14, 22, 38, tzinfo=utc),
        "2018-05-10T23:59:23+08:00": dt.datetime(2018, 5, 10, 15, 59, 23, tzinfo=utc),
        "2018-05-10T01:00:00-02:30": dt.datetime(2018, 5, 10, 3, 30, tzinfo=utc),
        "1970-01-01T00:00:00": dt.datetime(1970, 1, 1, tzinfo=utc),
        "": None, "n/a": None, "yesterday": None, "2019-02-30T10:00:00Z": None,
        "2019-13-01T10:00:00Z": None, " 2018-01-07T14:22:38Z": None, "2018-01-07 14:22:38Z": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r.t: r.ts for r in df.select("t", F.unix_micros(parse_event_time(F.col("t"))).alias("ts")).collect()}
    for text, want in cases.items():
        expected = None if want is None else int(want.timestamp() * 1_000_000)
        assert got[text] == expected, text
    assert got[None] is None


def test_iso_instant_accepts_space_separator(spark):
    df = spark.createDataFrame([("2020-11-01 06:04:50+08:00",), ("N/A",)], "t string")
    rows = df.select(F.unix_seconds(parse_iso_instant(F.col("t"))).alias("s")).collect()
    assert rows[0].s == int(dt.datetime(2020, 10, 31, 22, 4, 50, tzinfo=dt.timezone.utc).timestamp())
    assert rows[1].s is None


def test_private_address_matches_python_rules(spark):
    rng = random.Random(7)
    samples = [
        "10.0.0.1", "172.16.5.4", "172.32.0.1", "192.168.1.1", "8.8.8.8", "192.0.0.9", "192.0.0.10", "192.0.0.11",
        "255.255.255.255", "010.1.1.1", "1.2.3.256", " 10.0.0.7", "::", "::1", "::2", "fdaa:7d53::777e", "fe80::1",
        "2001:db8::1", "2001::1", "2001:1::1", "2001:1::3", "2001:3::1", "2001:4:112::1", "2001:20::1",
        "2001:30::5", "2001:200::1", "2002::1", "64:ff9b:1::5", "64:ff9b::5", "100::1", "100:0:0:1::1",
        "::ffff:10.1.2.3", "::ffff:8.8.8.8", "::ffff:0a01:0203", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::", "1::2::3",
        "12345::1", "ec2.amazonaws.com", "AWS Internal", "", "unknown", "fc00::", "FDAA::1", "::ffff:10.1.2",
        "1:2:3:4:5:6:10.0.0.1", "fe80::1%eth0", "fe80::1%", "0.0.0.0", "169.254.1.1", "198.19.255.255",
    ]
    for _ in range(400):
        samples.append(".".join(str(rng.choice([0, 10, 127, 169, 172, 192, 198, 203, 240, rng.randrange(256)]))
                                if i == 0 else str(rng.randrange(256)) for i in range(4)))
        samples.append(str(ipaddress.IPv6Address(rng.getrandbits(128))))
        samples.append(str(ipaddress.IPv6Address((rng.choice([0x2001, 0xfc00, 0xfe80, 0x2002, 0x64]) << 112)
                                                 | rng.getrandbits(100))))
    df = spark.createDataFrame([(s,) for s in samples] + [(None,)], "ip string")
    got = {r.ip: r.p for r in df.select("ip", is_private_ip(F.col("ip")).alias("p")).collect()}
    assert got[None] is False
    mismatches = [s for s in samples if got[s] != _python_private(s)]
    assert mismatches == []
