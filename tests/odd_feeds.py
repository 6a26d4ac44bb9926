"""Small edge-case feeds with ties, skewed keys, boundary values and deliberately malformed text.

All data is synthetic.
"""

import json
import math
from datetime import UTC, datetime
from itertools import accumulate
from random import Random

from tests.support import at

EDGE_CASE_INTEGERS = [
    *(
        "007",
        "+7",
        "-1",
        "-01",
        "-5",
        "0",
        "",
        "x",
        "7.0",
        "1e3",
        "７",
        "7\n",
        "\t7",
        "+",
        "--7",
    ),
    *("9223372036854775808", "0" * 30 + "7", "a=b,c"),
]
EDGE_CASE_NUMBERS = [
    *(
        "2.",
        "-.5",
        "+1E-4",
        " 7",
        "7\r\n",
        "\t7",
        "-0",
        "0",
        "1e39",
        "1e-60",
        "16777217",
        "1e999",
    ),
    *(
        "",
        ".",
        "1e",
        "NaN",
        "Infinity",
        "-Infinity",
        "7d",
        "7f",
        "0x1p3",
        "７",
        "7\f",
        "1_0",
    ),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        "2025-02-30T00:00:00Z",
        "2025-03-09T24:00:00Z",
        "2025-03-09T00:00:60Z",
        "2025-03-09",
    ),
    *(
        "0000-01-01T00:00:00Z",
        "0001-01-02T00:00:00Z",
        "1582-10-10T12:00:00Z",
        "date",
        "",
    ),
    *("1969-12-31T23:59:59Z", "1969-12-31T23:59:59.9999Z", "2024-02-29T00:00:00Z"),
    *(
        "2025-03-09T00:00:00.5Z",
        "2025-03-09T00:00:00.1234567891Z",
        "2025-03-09T00:00:00.Z",
    ),
    *("2025-03-09T00:00:00+00:00", " 2025-03-09T00:00:00Z", "2025-03-09T00:00:00Z\n"),
]
EDGE_CASE_KEYS = ["", " temp", "Temp", "a=b", "x" * 300, "größe", "two\nlines", "null"]
EDGE_CASE_JSON = [
    *(
        None,
        "",
        " ",
        "null",
        "{}",
        " {} ",
        "[]",
        '[{"make":"A"}]',
        '{"make":"A"',
        "7",
        '"A"',
    ),
    *('{"make":"A"} junk', '{"make":"A"}{"make":"B"}', '{"make":"A"},{"make":"B"}'),
    *(
        '{"make":"A"}]',
        "{'make':'A'}",
        '{"make":"\\q"}',
        '{"make":"\\u0041","year":2001}',
    ),
    *('{"make":"A","other":{"make":"B"}}', '{"Make":"A"}', '{"make":null,"model":""}'),
]


class EdgeCaseFeeds:
    """Edge-case data generator with one method per feed, each yielding rows in arrival order."""

    def __init__(self, seed: int = 0):
        self.random = Random(seed)

    def _usually(self, default, edge_cases, edge_case_rate=0.1):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )

    def _arrivals(self, num_rows: int, gaps: list[float]):
        """Pair increasing ``seq`` (from -5) with sorted arrival seconds that have ties and gaps."""
        seqs = accumulate(
            (self.random.choice([1, 1, 3, 10**12]) for _ in range(num_rows)), initial=-5
        )
        return zip(seqs, accumulate(self.random.choice(gaps) for _ in range(num_rows)))

    def _payload(self, separator: str, *fields) -> str | None:
        text = separator.join(map(str, fields))
        edge_cases = [
            None,
            "",
            text + separator,
            separator + text,
            text.rpartition(separator)[0],
        ]
        return self._usually(text, [*edge_cases, f"{text}{separator}memo"], 0.05)

    def _transfer(self) -> list[str]:
        accounts = self._usually(
            (7, 8), [(8, 7), (7, 7), (1, 2), (3, 2**53 + 1), (5, 6)], 0.6
        )
        amount = self.random.choice(
            [0, 1, 2000, 2000, 5000, 10_000, 10_001, -4000, -10_000]
        )
        return [
            self._usually(value, EDGE_CASE_INTEGERS, 0.04)
            for value in (*accounts, amount)
        ]

    def _number(self) -> str:
        return self._usually(
            str(self.random.randrange(-40, 200) / 8), EDGE_CASE_NUMBERS
        )

    def _key(self) -> str:
        return self._usually(
            self.random.choice(["temp", "temp", "door"]), EDGE_CASE_KEYS
        )

    def _instant(self, seconds: float) -> str:
        return self._usually(
            f"{at(seconds):%Y-%m-%dT%H:%M:%SZ}", EDGE_CASE_TIMESTAMPS, 0.08
        )

    def _flight(self, origin: str) -> str | None:
        choice = self.random.choice
        dep_delay = choice([-5, -2, 0, 0, 3, 20, 90])
        is_late = self.random.random() < (0.85 if dep_delay > 0 else 0.15)
        minutes = [
            dep_delay,
            choice([8, 15, 30]),
            choice([-3, 12]) if is_late else choice([0, "", "0.00"]),
        ]
        numeric_fields = [*minutes[choice([0, 0, 0, 2]) :], choice([300, 2139.0])]
        non_outliers = [
            text for text in EDGE_CASE_NUMBERS if text not in ("1e39", "16777217")
        ]
        return self._payload(
            ",",
            self._usually(1, ["Jan", "01"]),
            self._usually(self.random.randint(1, 7), ["", " 3"]),
            choice(['"AA"', "AA", "ü1"]),
            f"0{self.random.randrange(40)}",
            choice([origin, f'"{origin}"']),
            choice(["SFO", "JFK", ""]),
            '"0900"',
            *(self._usually(value, non_outliers, 0.03) for value in numeric_fields),
        )

    def city_messages(self):
        cities = ["London", "London", "NYC", "SF", "Moscow"]
        for seq, now in self._arrivals(
            600, [0, 0.25, 0.999999, 5, 10] * 8 + [600, 3600]
        ):
            topic = self._usually(
                self.random.choice(cities), ["london", "", "transactions"]
            )
            yield seq, topic, at(now), self._payload(" ", *self._transfer())

    def transfer_messages(self):
        for seq, now in self._arrivals(600, [0, 1, 20, 60, 120]):
            lag = self._usually(0, [1, 120, 480, 599, 600, 86_400, -240], 0.25)
            yield seq, at(now), self._payload(
                ";", self._instant(now - lag), *self._transfer()
            )

    def point_messages(self):
        for seq, now in self._arrivals(900, [0, 0.125, 0.25, 0.5]):
            lag = self._usually(0, [0.125, 0.875, 1, 1.125, 2, 60, -0.5], 0.3)
            epoch_ms = round(at(now - lag).timestamp() * 1000)
            epoch_ms = self._usually(
                epoch_ms, [*EDGE_CASE_INTEGERS, 253402300800000], 0.04
            )
            yield seq, at(now), self._payload(
                ",", epoch_ms, self._key(), self._number()
            )

    def control_messages(self):
        for seq, now in self._arrivals(120, [0, 0, 0.5, 5]):
            yield seq, at(now + 10), self._payload(" ", self._key(), self._number())

    def feed_events(self):
        yield -9, "gateway", datetime(1969, 12, 31, 23, 59, 59, 999_500, UTC)
        for seq, now in self._arrivals(600, [0, 1, 2]):
            lag = self.random.choice([0, 0, 5, 15, 29, 29.999999, 30, 31, 900, -3])
            yield seq, self._usually("gateway", [None, None, *EDGE_CASE_KEYS], 0.5), at(
                now - lag
            )

    def sensor_rows(self):
        for seq, now in self._arrivals(420, [0, 600, 1800]):
            site = self._usually(
                "mainworks", ["north"] * 9 + ["007", "a/b=c d", ""], 0.45
            )
            readings = [
                self._usually(self._number(), [None, 'a "b", c'], 0.02)
                for _ in range(9)
            ]
            yield seq, site, self._usually(
                self._instant(now), [None], 0.01
            ), *readings, "5"

    def ad_lines(self):
        for seq, now in self._arrivals(400, [0, 0, 3600, 4 * 3600]):
            ad = {
                "uniqueId": str(seq % 97),
                "make": self._usually(
                    "A", ["a", "A ", "é", "é", "", "null", None], 0.4
                ),
                "model": self._usually(None, ["A", "B", ""], 0.4),
                "year": self._usually("2001", [2001, "2002"], 0.3),
                "mileage": self._number(),
                "price": self._usually(self._number(), ["on request", None]),
                "contentChunk": 'line\none, "two" {three}',
            }
            line = json.dumps(ad, ensure_ascii=self.random.random() < 0.5)
            yield seq, at(now), self._usually(line, EDGE_CASE_JSON, 0.2)

    def flight_lines(self):
        for seq, _ in self._arrivals(700, [0]):
            yield seq, self._flight(
                self._usually("ATL", ["ORD"] * 9 + ["SEA", "atl", "JFK"], 0.5)
            )

    def flight_messages(self):
        for seq, now in self._arrivals(1200, [0, 0, 0, 0.5]):
            origin = self._usually("ATL", ["ORD"] * 5 + ["SEA", "JFK"], 0.5)
            airport = self._usually(origin, [None, "atl", ""], 0.05)
            yield seq, airport, at(now), self._flight(origin)

    def model_changes(self):
        edge_cases = [
            None,
            [],
            [0.0] * 6,
            [1.0] * 5,
            [1.0] * 7,
            [900.0] * 6,
            [-900.0] * 6,
        ]
        edge_cases += [
            [1.0] * 5 + [invalid_weight]
            for invalid_weight in (None, math.nan, math.inf)
        ]
        for seq, now in self._arrivals(100, [0, 0, 0.5, 5]):
            airport = self.random.choice(
                ["ATL", "ATL", "ATL", "ORD", "SEA", "atl", "", None]
            )
            weights = [self.random.randint(-16, 16) / 16 for _ in range(6)]
            yield seq, airport, at(now + 5), self._usually(weights, edge_cases, 0.3)

    def index_replies(self):
        cause_chains = [
            None,
            [],
            [None],
            ["QUEUE_FULL"],
            ["timeout"],
            ["transport", "malformed_document"],
        ]
        for seq, now in self._arrivals(300, [0, 1]):
            retryable_causes = self.random.choice(
                [["queue_full"], ["malformed_document", None, "queue_full"]]
            )
            request_id = self._usually(1, range(2, 60), 0.6)
            causes = self._usually(
                retryable_causes, cause_chains, 0.02 if request_id == 1 else 0.4
            )
            yield from [
                (seq, request_id, at(now), None, causes, "")
            ] * self.random.choice([1, 1, 3])

    def airports(self):
        yield from [("ATL", "Made-up Field"), ("ORD", None), ("ZZZ", "No flights")]
