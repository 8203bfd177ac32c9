"""Generators for a small dataset dominated by edge cases.

All data is synthetic, including the deliberately malformed dates, keys, files and pages. Values
are sampled from short lists so that ties, duplicates and conflicts are frequent.
"""

from __future__ import annotations

import csv
import datetime
import random

from tests.builders import ARRIVAL_TIME, HEADERS, csv_text, make_dump_file, make_fact

BIG_ID = 999_999_999_999_999_999
SUMMARIES = [
    "Crash",
    "crash ",
    " ",
    'Menu, "File" frozen',
    '"',
    "two\nlines",
    "two\r\nlines\r",
    "\n\nId,Project\n",
    "back\\slash\\",
    '\\"',
    "#1 崩れる 🐞",
    "🐞" * 500,
]
USERS = ["ann", "ANN", "ann ", " ann", "Änn", "änn", "bob", "Cy", "new", "NEW"]
USERS += ["Unknown", " ", "N/a"]
STATES = ["new", "open", "Fixed ", "fixed", "resolved", "closed", "verified"]
STATES += ["won't fix", "reopened"]
MISSING_VALUES = [None, "", "N/A", "null"]

DIMENSIONS = {
    "dim_user": [
        *enumerate(["Unknown", "Ann", "ann ", "Änn"]),
        *enumerate(["bob", "BOB", "idle"], start=5),
    ],
    "dim_project": [(1, "App"), (2, "APP "), (3, "Site"), (4, "unknown")],
    "dim_version": [(0, "Unknown"), (1, "4.1"), (2, "4.10"), (4, "5.0-RC")],
    "dim_category": [
        (0, "Unknown"),
        (1, "ui"),
        (2, "Import, Export"),
        (3, "éclair"),
        (-4, "odd"),
    ],
    "dim_status": [
        (0, "Unknown"),
        *enumerate([*STATES, "public", "duplicate"], start=1),
    ],
    "dim_rating": [
        ("priority", 0, "Unknown"),
        ("priority", 1, "normal"),
        ("priority", 2, "none"),
        ("severity", 1, "Crash"),
        ("severity", 2, "minor"),
        ("severity", 3, "MAJOR "),
        ("reproducibility", 0, "Unknown"),
        ("reproducibility", 2, "Always"),
        ("Priority", 3, "another kind"),
    ],
    "dim_os": [
        (0, "Unknown", "Unknown", "Unknown"),
        (1, "x64", "Windows", "11"),
        (2, "X64", "windows ", "10"),
        (3, "Unknown", "Darwin", "Unknown"),
        (4, "arm", " ", "1"),
        (5, "arm", "Linux Mint", "20.1"),
        (6, "arm", "Haiku", "20.10"),
    ],
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    days = [
        datetime.date(2024, 2, 29),
        datetime.date(2025, 3, 3),
        datetime.date(2025, 5, 11),
    ]
    calendar_rows = [
        (int(f"{day:%Y%m%d}"), day, day.day, day.month, day.year) for day in days
    ]
    return DIMENSIONS | {
        "dim_calendar": [(0, datetime.date(1900, 1, 1), 1, 1, 1900), *calendar_rows],
        "fact_bug": _generate_facts(rng),
        "dump_rows": _generate_dump_rows(rng),
        "dump_files": _generate_dump_files(rng),
        "listing_pages": _generate_pages(rng),
    }


def _generate_facts(rng: random.Random) -> list[dict]:
    choice = rng.choice
    start_ids = [
        20250301,
        20250303,
        20250310,
        20250317,
        20250512,
        20250518,
        20250519,
        20250604,
    ]
    date_ids = [
        0,
        20250230,
        20240229,
        20250303,
        20250304,
        20250402,
        20250511,
        20250601,
        20250720,
        -7,
    ]
    domains = {
        "summary": SUMMARIES,
        "date_submitted_id": date_ids,
        "date_updated_id": date_ids,
        "project_id": range(6),
        "reporter_id": [0, 1, 1, 2, 3, 8, 9],
        "assignee_id": [0, 0, 1, 2, 3, 5, 6, 8],
        "priority_id": range(4),
        "severity_id": range(5),
        "reproducibility_id": range(3),
        "product_version_id": range(4),
        "version_fixed_id": [0, 1, 3, 4, 5],
        "category_id": [-4, 0, 1, 2, 3, 4],
        "os_id": range(8),
        "view_status_id": [0, 10, 1],
        "status_id": [1, 2, 5, 6, 12],
        "resolution_id": [*range(13), 3, 4, 5],
    }
    rows = []
    fact_keys = rng.sample(range(1, 5000), 1000)
    for bug_id in [*range(-1, 90), BIG_ID]:
        state = {column: choice(values) for column, values in domains.items()}
        if bug_id % 9 == 0:
            state |= {
                "reporter_id": 100 + bug_id % 4,
                "assignee_id": choice([0, 100, 200]),
            }
        for _ in range(rng.randint(1, 9)):
            mutable_columns = [*domains, *["resolution_id", "assignee_id"] * 4]
            for column in rng.sample(mutable_columns, choice([0, 1, 2])):
                state[column] = choice(domains[column])
            start = choice([*start_ids, *start_ids, 0, 20250431])
            end = choice(
                [None, None, 0, 20250309, 20250316, 20250517, 20250518, 20251231]
            )
            is_current = rng.random() < 0.45
            rows.append(
                make_fact(
                    fact_keys.pop(), bug_id, start, end, is_current=is_current, **state
                )
            )
    return rows


def _generate_record(rng: random.Random, bug_id: int | None) -> dict:
    choice = rng.choice
    dates = [
        "2025-03-03",
        "2025-03-09 02:30",
        "2025-03-09 02:30:00",
        "2024-02-29 23:59:59",
        "1500-01-01",
        "2025-02-29",
        "2025-03-03 24:00",
        "2025-3-3",
        "2025-03-03 ",
        "2025-03-03\n",
        "2025-03-03T01:00",
    ]
    domains = {
        "project": ["App", "app", "Fresh", "unknown "],
        "reporter": USERS,
        "assigned_to": USERS,
        "priority": ["Normal", "none", "ÜBER"],
        "severity": ["crash", "Major"],
        "reproducibility": ["always", "once"],
        "product_version": ["4.1", "4.10", "6"],
        "category": ["UI", "ÉCLAIR", "net"],
        "date_submitted": dates,
        "os": ["Windows", "windows", " "],
        "os_version": ["11", "20.10"],
        "platform": ["x64"],
        "view_status": ["Public", "private"],
        "updated": dates,
        "summary": SUMMARIES,
        "status": STATES,
        "resolution": [*STATES, "on hold"],
        "fixed_in_version": ["5.0-rc", "6 "],
    }
    sampled_values = {
        name: choice(MISSING_VALUES if rng.random() < 0.2 else values)
        for name, values in domains.items()
    }
    return {"bug_id": bug_id} | sampled_values


def _generate_dump_rows(rng: random.Random) -> list[dict]:
    choice = rng.choice
    file_suffixes = [
        *("2025-03-10", "2025-04-01", "2025-05-19-amended"),
        *("2025-06-09-a", "2025-06-09-b", "2025-07-01"),
        *("2025-08-04-of-2025-01-01", "latest", "2025-02-30-or-2025-03-03"),
    ]
    rows = []
    for bug_id in [*range(40, 110), BIG_ID, None, None]:
        record = _generate_record(rng, bug_id)
        for suffix in rng.choices(file_suffixes, k=rng.randint(1, 9)):
            column = choice(list(record))
            new_record = _generate_record(rng, bug_id)
            updates = [
                {},
                {column: new_record[column]},
                {"resolution": new_record["resolution"]},
            ]
            record = record | choice(updates)
            oversized_values = [
                {"summary": "🐞" * 501},
                {"reporter": "x" * 101, "os": "x" * 101},
            ]
            invalid_values = choice([{}] * 20 + oversized_values)
            delay = datetime.timedelta(hours=choice([0, 1, 500]))
            fetched_at = datetime.datetime(2025, 6, 29, 23) + delay
            file_metadata = {
                "file_name": f"tracker-dump-{suffix}.csv",
                "fetched_at": fetched_at,
            }
            rows += [file_metadata | record | invalid_values] * choice([1, 1, 1, 3])
    return rows


def _generate_dump_files(rng: random.Random) -> list[dict]:
    def make_csv(*extra_records: dict) -> str:
        records = [
            _generate_record(rng, bug_id)
            for bug_id in rng.sample([*range(12), BIG_ID], 8)
        ]
        headers = rng.sample([*HEADERS, "Votes", "id"], len(HEADERS) + 2)
        line_ending = rng.choice(["\n", "\r\n"])
        text = csv_text(
            [*records, records[0], *extra_records],
            headers,
            lineterminator=line_ending,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        )
        prefix = rng.choice(["", "\ufeff", f"\ufeff{line_ending}"])
        return prefix + text.removesuffix(line_ending) + line_ending * rng.randint(0, 2)

    header = ",".join(HEADERS)
    text_by_suffix = {
        "2025-10-27-a": make_csv(),
        "2025-11-01-a": make_csv(),
        "2025-11-01-a_v2": make_csv(),
        "2025-11-01-É 100%+[1]": make_csv(),
        "2025-11-03-header": header,
        "2025-11-03-short": f"{header}\n007,App\n\n8,App{',x' * 25}\n",
        "2025-11-10-a": make_csv(),
        "2025-11-10-empty": "",
        "2025-11-17-blank": "\ufeff\r\n",
        "2025-11-17-page": "<html>Busy</html>\n<p>Later</p>",
        "2025-11-17-column": csv_text([_generate_record(rng, None)], HEADERS[:-1]),
        "2025-11-17-no-id": make_csv(
            _generate_record(rng, None), {"bug_id": 50, "summary": "x" * 501}
        ),
        "2025-11-17-odd-id": f"{header}\n-1\n 2\n1e3\n{'9' * 19}\n٣\n \n\"\"\n\"4\n\"",
        "2025-11-17-long": make_csv({"bug_id": 50, "summary": 'x"\n' * 20_000}),
        "2025-11-17-conflict": make_csv(
            *({"bug_id": 50, "reporter": name} for name in ("Mo", "MO"))
        ),
        "2025-11-24-repeat": make_csv(
            *({"bug_id": 50, "priority": name} for name in ("Low", "LOW"))
        ),
        "2025-11-31": make_csv(),
        "2025-13-01-empty": "",
        "latest": make_csv(),
        "latest-empty": "",
        "old copy-2025-10-20": make_csv(),
    }
    non_dump_names = [
        "tracker-dump-2025-10-27-a.csv.bak",
        "Tracker-Dump-2025-10-27.CSV",
        "notes.csv",
    ]
    return [
        *(
            make_dump_file(f"tracker-dump-{suffix}.csv", text)
            for suffix, text in text_by_suffix.items()
        ),
        *(make_dump_file(name, make_csv()) for name in non_dump_names),
    ]


def _generate_pages(rng: random.Random) -> list[tuple]:
    fragments = [
        *("<table>", "<TABLE class='files'>", "</table>", "</TABLE >"),
        *("<tablex>", "<tr><td>", "1 < 2"),
        '<a href="tracker-dump-2025-10-27-a.csv">',
        '<a href="tracker-new.csv">new</a>',
        '<A HREF="tracker-new.CSV">',
        "<a class=x href='tracker q&amp;a&amp;lt;&#39;&quot;.csv'>",
        "<a\nhref = old/tracker-bare.csv>",
        '<a data-href="tracker-no.csv" title="a > b href=\'no\'" href=" tracker-yes.csv">',
        '<a href="">',
        '<a name="top">',
        '<a hreflang="en">',
        '<abbr href="tracker-abbr.csv">',
        '<img alt="<a href=tracker-alt.csv> </table>">',
        '<!-- </table><table><a href="tracker-hidden.csv"> -->',
        "<script>write('<a href=\"tracker-script.csv\">')</script>",
    ]
    truncated_tags = [
        "",
        "",
        '<a href="tracker-cut.csv',
        "<a href=tracker-cut.csv",
        "<!-- <a href=x>",
    ]
    pages = [
        "".join(rng.choices(fragments, k=25)) + rng.choice(truncated_tags)
        for _ in range(60)
    ]
    return [
        (
            n,
            f"https://site{n % 3}.example/",
            ARRIVAL_TIME + datetime.timedelta(days=n % 7),
            html,
        )
        for n, html in enumerate([None, "", *pages])
    ]
