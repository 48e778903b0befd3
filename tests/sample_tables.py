"""Small samples of the standard tables with many edge cases.

All values are synthetic, including the malformed addresses and invalid documents.
"""

import random
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pyarrow.parquet as pq

from tagloom.sources import schemas
from tagloom.sources.scorecard import DEFAULT_POINTS
from tests.support import make_arrow_table

SCHEMAS = {
    "profile_tag_ip": schemas.TAG_FEED,
    "entity_tags": schemas.ENTITY_TAGS,
    "index_records": schemas.INDEX_RECORDS,
    "ip_verdicts": schemas.VERDICTS,
    "address_ranges": schemas.ADDRESS_RANGES,
    "scorecard": schemas.SCORECARD,
    "scorecard_revisions": schemas.SCORECARD_REVISIONS,
    "tag_segments": schemas.SEGMENTS,
}

POINTS = {
    f"{family}_{level:03d}": points
    for family, points_by_level in DEFAULT_POINTS.items()
    for level, points in enumerate(points_by_level, start=1)
}
GATEWAY = "198.51.100.77"
ADDRESSES = [f"203.0.113.{host}" for host in range(16)] + [
    f"240.1.{n}.9" for n in range(12)
]
EDGE_CASE_ADDRESSES = [
    *(
        "10.0.0.0",
        "10.1.2.3",
        "172.31.255.255",
        "192.168.0.0",
        "203.000.113.001",
        "0.0.0.0",
    ),
    *(
        "255.255.255.255",
        "256.1.1.1",
        "1.2.3",
        "203.0.113.1\n",
        " 203.0.113.1",
        "::1",
        "",
        None,
    ),
]
EDGE_CASE_TAGS = [
    *(
        "",
        " ",
        " A11U004_007 ",
        "a11u004_007",
        "A11U004_007:9",
        "A11U004_999",
        "B22X001_001",
    ),
    *(
        "ip",
        "sorce",
        "tagList",
        'say "x"',
        "back\\slash",
        "a,b",
        "tab\t",
        "line\n",
        "<",
        ">",
    ),
    *("Ａ", "\U0001f600", "x" * 3000, None),
]
EDGE_CASE_WEIGHTS = [None, "", " 1", "1.0", "2", "2:9", "1,5"]
DAYS = [str(date(2020, 5, 27) + timedelta(n)) for n in range(13) if n != 7]
EDGE_CASE_DAYS = [
    *(
        None,
        "",
        "junk",
        "2020-02-30",
        "2020/06/01",
        "20200601",
        "2020-06-011",
        "2020-03-08",
    ),
    *("2020-06-01 10:00:00", " 2020-06-01", "2020-6-1", "2020-06-07T1", "2020-06-07\n"),
]
DOCS = [
    *(
        '{"v": 1}',
        '{"v": "1", "w": null}',
        '{"v": [1], "v": {"a": 1}}',
        "{}",
        ' {"w":\r\n2} ',
    ),
    *(
        '{"\\u00e9": true, "é\U0001f600": 1e3}',
        '{"v": 1',
        "[1]",
        "text",
        "",
        " \t\n",
        None,
    ),
]
DOC_IDS = [
    "a",
    "A",
    "hot",
    "hot",
    "hot",
    "",
    "null",
    'q"\\',
    "é" * 256,
    "é" * 257,
    None,
]


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    return {
        "profile_tag_ip": _generate_tag_feed(rng),
        "entity_tags": _generate_entity_tags(rng),
        "index_records": _generate_index_records(rng),
        "ip_verdicts": _generate_verdicts(rng),
        "address_ranges": _generate_address_ranges(rng),
        "scorecard": list(POINTS.items()),
        "scorecard_revisions": _generate_revisions(rng),
        "tag_segments": _generate_segments(rng),
    }


def write_tables(folder, tables):
    """Write every standard table to ``folder`` as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def _maybe_edge_case(rng, share, edge_cases, default):
    return rng.choice(edge_cases) if rng.random() < share else default


def _generate_tag_feed(rng):
    tag_profiles = [rng.sample(sorted(POINTS), 5) for _ in range(3)]
    rows = []
    for address in [GATEWAY, *ADDRESSES, *EDGE_CASE_ADDRESSES]:
        profile = rng.choice(tag_profiles)
        for day in rng.sample(DAYS, 10):
            tags = [
                *rng.sample(profile, rng.choice([2, 4, 5, 5])),
                rng.choice(EDGE_CASE_TAGS),
            ]
            for tag in tags + rng.sample(sorted(POINTS), rng.choice([0, 1, 4])):
                weight = _maybe_edge_case(rng, 0.2, EDGE_CASE_WEIGHTS, "1")
                minutes = _maybe_edge_case(
                    rng, 0.1, [1440, 2879, 2880, 7000], 30 * rng.randrange(6)
                )
                loaded_at = datetime.fromisoformat(day) + timedelta(minutes=minutes)
                rows.append(
                    (
                        address,
                        tag,
                        weight,
                        _maybe_edge_case(rng, 0.04, EDGE_CASE_DAYS, day),
                        loaded_at,
                    )
                )
    duplicates = rng.choices(rows, k=200) + rng.choices(
        [r for r in rows if r[0] == GATEWAY], k=1400
    )
    for address, tag, weight, day, loaded_at in duplicates:
        delay = timedelta(minutes=rng.choice([0, 0, 31, 4000]))
        new_weight = _maybe_edge_case(rng, 0.2, EDGE_CASE_WEIGHTS, weight)
        rows.append((address, tag, new_weight, day, loaded_at + delay))
    # This timestamp falls in the daylight saving time gap of the test time zone.
    rows.append(
        (GATEWAY, "A11U001_001", "1", "2020-03-07", datetime(2020, 3, 8, 2, 30))
    )
    rng.shuffle(rows)
    return rows


def _generate_entity_tags(rng):
    tag_groups = [
        [f"kit{group_id}-{i}" for i in range(size)]
        for group_id, size in enumerate([5, 9, 30, 6])
    ]
    rows = [
        (GATEWAY, tag) for tag in [*tag_groups[0], *tag_groups[2], *EDGE_CASE_TAGS] * 3
    ]
    for index, address in enumerate([*ADDRESSES, *EDGE_CASE_ADDRESSES]):
        tag_group = rng.choice([*tag_groups, []])
        extra_tags = rng.sample(
            ["common", f"own-{index}", rng.choice(EDGE_CASE_TAGS)], rng.randrange(3)
        )
        rows += [
            (address, tag) for tag in [*tag_group[rng.randrange(2) :], *extra_tags]
        ]
    rows += rng.choices(rows, k=50)
    rng.shuffle(rows)
    return rows


def _generate_index_records(rng):
    records = [
        (
            record_id,
            rng.choice(DOC_IDS),
            rng.choice(DOCS),
            datetime(2020, 6, rng.randint(1, 4)),
        )
        for record_id in range(120)
    ]
    return records + rng.choices(records, k=60)


def _generate_verdicts(rng):
    addresses = [GATEWAY, "192.0.2.1", *ADDRESSES, *EDGE_CASE_ADDRESSES]
    labels = [True, False, False, None]
    return [
        (n, rng.choice(addresses), rng.choice(labels), datetime(2020, 6, 1 + n % 2))
        for n in range(60)
    ]


def _generate_address_ranges(rng):
    bounds = [(None, 5), (5, None), (2**32, 0), (-5, 3), (240 << 24, (241 << 24) - 1)]
    for _ in range(24):
        ip_long = int(IPv4Address(rng.choice(ADDRESSES)))
        bounds.append(
            (ip_long - rng.choice([0, 1, 2]), ip_long + rng.choice([0, 1, 3]))
        )
    return [
        (
            n,
            first,
            last,
            rng.choice(["north", "south", None]),
            rng.choice([True, False, None]),
        )
        for n, (first, last) in enumerate(bounds + bounds[-4:])
    ]


def _generate_revisions(rng):
    tags = [*rng.sample(sorted(POINTS), 12), "B22X001_001", ""]
    days = [date(2019, 1, 1), date(2020, 6, 1), date(2020, 6, 5), date(2021, 1, 1)]
    return [
        (
            n,
            rng.choice(["live", "a", "b"]),
            rng.choice(tags),
            rng.randint(-9, 25),
            rng.choice(days),
        )
        for n in range(90)
    ]


def _generate_segments(rng):
    tags = [*POINTS, "unknown", "", None]

    def sample_tags(sizes):
        size = rng.choice(sizes)
        return None if size is None else rng.choices(tags, k=size) * rng.choice([1, 2])

    criteria = [
        (
            sample_tags([None, 0, 1, 2]),
            sample_tags([None, 0, 6]),
            sample_tags([None, 1, 3]),
        )
        for _ in range(30)
    ]
    return [
        (n, *tag_lists) for n, tag_lists in enumerate([(None, [None], []), *criteria])
    ]
