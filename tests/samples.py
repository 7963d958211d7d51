"""Small synthetic inputs shared across tests."""

from meterflow.plans.weather.parse import FIELDS

_CALM_NIGHT_OBSERVATION = (
    "12:55 AM,41.0,37.4,N/A,30.10,10.0,Calm,Calm,-,N/A,,Clear,0,2024-01-02 05:55:00"
)

COUNTIES = [
    ("2", "county", "A & <B>", "co'op", 1, 100, "KABC"),
    ("1", "county", "{counts}", "co'op", 2, 50, None),
]

LISTING = """Chain FORWARD (policy ACCEPT 12 packets, 3400 bytes)
    pkts  bytes target prot opt in out source     destination
       5    500 ACCEPT all  --  *  *   192.0.2.9  0.0.0.0/0
       1     60 DROP   all  --  *  *   192.0.2.3  0.0.0.0/0
7    700 ACCEPT all  --  *  *   192.0.2.9  0.0.0.0/0\r
     12K    900 ACCEPT all  --  *  *   192.0.2.9  0.0.0.0/0
       2    200 ACCEPT all  --  *  *   192.0.2.10 0.0.0.0/0 tcp dpt:443
       3    300 ACCEPT all"""


def weather_line(**overrides):
    fields = {**dict(zip(FIELDS, _CALM_NIGHT_OBSERVATION.split(","))), **overrides}
    return ",".join(fields.values()) + "<br />"


def write_file(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return path


def write_weather_page(root, page_date, station, fetch_id, *lines):
    partition_path = f"page_date={page_date}/station={station}/fetched_micros={fetch_id}/fetch_id={fetch_id}"
    write_file(
        root / partition_path / "page.txt",
        "\r\n".join(["Time,Temperature<br />", *lines]),
    )
