"""Small edge-case tables that respect the declared keys but are otherwise as dirty as possible.

All names and texts are synthetic, and many are deliberately malformed.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

TEXTS = [
    "",
    " ",
    "n/a",
    "null",
    "#not a comment",
    'said "fine", left',
    '"',
    "ends in a backslash\\",
    '\\"',
    "two\nlines",
    "windows\r\nline",
    "lone\rreturn",
    "\tpadded\u00a0",
    "\u2003Zoë Ōta\u3000",
    "経過 😀 " * 20,
]
VISIT_TYPES = [
    *["In-Person", "Telehealth"] * 8,
    *[
        " in-person\u00a0",
        "TELEHEALTH\t",
        "TÉLÉ-visit",
        "home  visit2go",
        "all",
        "",
        " ",
    ],
]
STATUSES = [*["Completed"] * 5, "Reviewed", "Reviewed", "Draft", "completed"]
SPECIALTIES = [
    "General Practice",
    "General Practice",
    "Cardiology",
    "Other",
    "cardiology",
    "All",
]
DIAGNOSES = [
    (3, "A1", "Dornitis", "Acute"),
    (1, "A2", "Chronic dornitis", "Chronic"),
    (-2, "A3", "50% (left)", "Chronic"),
    (7, "A4", "Émber palsy", None),
    (8, "Z00", "Review", "Preventive"),
]
COMPLAINTS = [
    *TEXTS,
    "CHRONIC DORNITIS",
    "a review of dornitis",
    "ÉMBER PALSY",
    "x50% (LEFT)x",
]
START_TIMES = [
    *[
        f"2024-03-{day:02}T{hour:02}:30:00Z"
        for day in (9, 10, 11)
        for hour in (2, 7, 23)
    ],
    *[
        "2024-03-10T02:30:00-05:00",
        "2023-12-31T23:45:10-00:30",
        "2024-03-01T00:10:00+05:30",
    ],
    *[
        "2024-02-30T09:00:00Z",
        "2024-03-10T24:00:00Z",
        "2024-03-10 02:30:00Z",
        "2024-03-10",
        "",
    ],
    *[
        "2024-03-10T02:30:00Z\n",
        "2024-03-10T02:30:00.5Z",
        "2024-03-10T02:30:00+0100",
        "unknown",
    ],
]


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all twelve input tables."""
    rng = random.Random(seed)

    def pick_nullable(options):
        return None if rng.random() < 0.07 else rng.choice(options)

    def pick_skewed(options):
        return options[0] if rng.random() < 1 / 3 else pick_nullable(options)

    def add_duplicates(rows):
        rows += rng.choices(rows, k=len(rows) // 10) + rows[:1] * 20
        return rng.sample(rows, len(rows))

    days = [datetime(2024, 2, 26) + timedelta(n) for n in range(18)]
    days += [
        datetime(2022, 10, 3) + timedelta(30 * n)
        for n in (0, 1, 4, 6, 14, 26, 28, 29, 31)
    ]
    # 02:30 on 2024-03-10 falls in the DST gap of the test session's time zone.
    times_of_day = [timedelta(hours=hours) for hours in (0, 2.5, 12, 14.5)] + [
        timedelta(1, 0, -1)
    ]
    timestamps = [day + time for day in days for time in times_of_day]
    scores = [0.0, 0.35, 0.8, 0.85, 0.86, 0.89, 0.9, 0.95, 1.0, 1.05]
    turnaround_minutes = [
        -1.0,
        0.0,
        0.01,
        29.95,
        *range(35, 47),
        40.05,
        60.0,
        125.5,
        300.0,
        300.01,
        5e4,
    ]
    patient_ids = range(-5, 75)
    provider_ids = range(-2, 17)
    scribe_ids = range(26)
    encounter_ids = rng.sample(range(-100, 2000), 600)

    encounters = [
        (
            *(
                key,
                pick_skewed(patient_ids),
                pick_skewed(provider_ids),
                pick_nullable(timestamps),
                pick_nullable(VISIT_TYPES),
            ),
            *(
                pick_nullable(["A1", "A2", "A3", "A4", "a1", ""]),
                pick_nullable(["99213", "99285"]),
                pick_nullable(STATUSES),
            ),
            *(pick_nullable(turnaround_minutes), pick_nullable(scores)),
        )
        for key in encounter_ids
    ]
    encounters.append(
        (2001, 3, 40, timestamps[0], "In-Person", "A1", None, "Draft", None, None)
    )
    encounters += [
        (2002 + n, n, 41, days[-n], None, None, None, None, 33.3, 0.7) for n in range(6)
    ]

    delays = [
        timedelta(0),
        timedelta(1),
        timedelta(1, 0, 1),
        timedelta(0, 0, -1),
        timedelta(0, 99),
    ]
    durations = [
        timedelta(seconds=seconds) for seconds in (-3, 3, 9, 2.999999, 1800, 5403)
    ]
    activity = []
    for key in range(350):
        visit = pick_skewed(encounters) or (pick_nullable([9999]), None, None, None)
        start = (visit[3] or timestamps[0]) + rng.choice(delays)
        end = pick_nullable([start + duration for duration in durations])
        scribe_id = pick_skewed(scribe_ids[3:])
        activity.append(
            (
                key,
                scribe_id,
                visit[0],
                pick_nullable([start]),
                end,
                pick_nullable(range(4)),
                pick_nullable(scores),
            )
        )
    activity.append((350, 2, None, None, None, None, None))

    findings = [
        "Plan Unclear",
        "Plan Unclear",
        "plan unclear",
        "Code Mismatch",
        *TEXTS[:8],
    ]
    audit_dates = [date(2024, 6, 1), date(2024, 12, 31), date(2025, 1, 1)]
    audits = [
        (
            key,
            pick_skewed([*encounter_ids, 9999]),
            1,
            pick_nullable(scores),
            pick_nullable(scores),
        )
        + (pick_nullable(audit_dates), pick_nullable(findings))
        for key in range(250)
    ]

    birth_dates = [
        date(year, 6, 30)
        for year in (1900, 1905, 1959, 1960, 1985, 2007, 2008, 2025, 2027)
    ]
    patient_uids = [f"{letter}{n}" for letter in "aBé😀～" for n in range(5)]
    provider_uids = [f"p{n}" for n in range(30)]
    visit_uids = [f"v{n}" for n in range(150)]
    raw_birth_dates = [
        "1990-02-28",
        "1990-02-30",
        "0000-01-01",
        "1990-2-3",
        " 1990-02-28",
        "1990",
        "",
    ]
    raw_counts = [
        "7",
        "7.0",
        " +7\u00a0",
        "-3.5",
        "-0",
        "1e3",
        "1,000",
        "7.",
        ".5",
        "٣",
        "many",
        "12",
    ]
    raw_specialties = [
        "Family heart care",
        "BONE & joint",
        "Neuro-derma",
        "gynec.",
        "Pediatrics",
        "",
        "x",
    ]
    encounter_classes = [
        "wellness",
        "Wellness",
        "VIRTUAL",
        " virtual",
        "phone",
        "inpatient",
        "urgentcare",
    ]
    return {
        "encounters": encounters,
        "scribe_activity": add_duplicates(activity),
        "quality_audit_log": add_duplicates(audits),
        "diagnoses": DIAGNOSES,
        "patients": [
            (
                key,
                pick_nullable(TEXTS),
                pick_nullable(birth_dates),
                pick_nullable(["Male", "F"]),
                pick_nullable(["Private", "private", ""]),
            )
            + (
                pick_nullable(birth_dates),
                pick_nullable(["00123"]),
                pick_nullable(TEXTS),
                pick_nullable(["North"]),
            )
            for key in patient_ids[:-4]
        ],
        "providers": [
            (
                key,
                pick_nullable(TEXTS),
                pick_nullable(SPECIALTIES),
                pick_nullable(["North", "South"]),
            )
            for key in [*provider_ids[:-2], 41, 42]
        ]
        + [(40, "Unscored", "Untimed", "North")],
        "scribes": [
            (
                key,
                pick_nullable(TEXTS),
                pick_nullable([-1, 0, 1, 6, 7, 18, 19, 100, 101]),
                pick_nullable(["Morning", "Night"]),
            )
            for key in scribe_ids[:-3]
        ],
        "source_patients": [
            (
                uid,
                pick_nullable(TEXTS),
                pick_nullable(TEXTS),
                pick_nullable(raw_birth_dates),
                pick_nullable(["f", "NOT STATED", " m", ""]),
            )
            + (pick_nullable(["00123"]), pick_nullable(TEXTS), pick_nullable(["North"]))
            for uid in patient_uids[:-2]
        ],
        "source_providers": [
            (
                uid,
                pick_nullable(TEXTS),
                pick_nullable(raw_specialties),
                pick_nullable(raw_counts),
            )
            for uid in provider_uids[:-2]
        ],
        "source_encounters": add_duplicates(
            [
                (
                    uid,
                    pick_nullable(START_TIMES),
                    pick_skewed(patient_uids),
                    pick_skewed(provider_uids),
                    pick_nullable(encounter_classes),
                )
                + (
                    pick_nullable([None, *COMPLAINTS[-3:]]),
                    pick_nullable([None, pick_nullable(COMPLAINTS)]),
                )
                for uid in visit_uids[:-5]
            ]
        ),
        "source_conditions": [
            (
                line,
                pick_skewed(visit_uids),
                None,
                pick_nullable(["C1", "c1", "C2", "", f"D{line}"]),
            )
            + (pick_nullable(COMPLAINTS),)
            for line in rng.sample(range(-10, 900), 150)
        ],
        "source_medications": [
            (
                line,
                pick_skewed(visit_uids),
                pick_nullable(patient_uids),
                pick_nullable(START_TIMES),
                pick_nullable(TEXTS),
            )
            for line in rng.sample(range(-10, 900), 150)
        ],
    }
