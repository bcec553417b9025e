"""Generate small input tables with a high rate of edge cases and data quality issues.

Values are sampled from short lists, so nulls, duplicates, ties and spelling variants occur in all
combinations. All names and corrupted text are synthetic.
"""

import csv
import io
from datetime import datetime, timezone
from decimal import Decimal
from random import Random

from touchline.deliveries.lines import FILE_SCHEMAS

PLAYERS = [
    *(
        "Inés Muñiz",
        "Ines Muniz",
        "  inés muñiz ",
        "Ine\N{COMBINING ACUTE ACCENT}s Muniz",
    ),
    *("Søren Øby", "SOREN OBY", "Łukasz Straße", "Lukasz Strasse", "Æsa Đurı", "Œil"),
    *(
        "Tavo",
        "Tavo Reis",
        "Tavo\t",
        "Tavo\N{NO-BREAK SPACE}",
        "Trialist",
        'Bo "Two", Jr',
    ),
    *("MuÃ±iz", "MuÃ±iz Ã", "MuÃ±iz Ł", " ", "Line\nBreak"),
]
TEAMS = [
    "Órvessa Wanderers",
    "Orvessa Wanderers",
    "Brook",
    "brook",
    "Brook ",
    "Cliff",
    "DÃ¼ne",
]
STADIUMS = ["North Park", "north park", "Nörth Park", "Quay, East", "Gone Ground"]
ROLES = ["Goalkeeper", "Forward", "Forward", "Defender", "forward", "", " "]
GOAL_TYPES = [
    "Header",
    "Own goal",
    "OWN GOAL",
    "own-goal",
    "Own Goal ",
    "Free kick",
    "2ND o'é",
    "",
]
GROUPS = [
    "A",
    "A",
    "B",
    "RO32",
    "RO16",
    "QF",
    "SF",
    "3rd Place",
    "Final",
    "Final",
    "final",
    "",
]
EDITIONS = [(1, 1998), (1, 2002), (1, 2006), (1, 2010), (2, 2002), (2, 2003), (-3, 0)]
INVALID_NUMBERS = [
    "45+2",
    "58%",
    "n/a",
    "7.0",
    " ",
    "1e2",
    "5.",
    ".5",
    "3\t",
    "1,16",
    "999.995",
]
EDGE_CASE_NUMBERS = [
    " 7 ",
    "+3",
    "-0",
    "007",
    "",
    "2147483648",
    "9223372036854775808",
    "1.005",
]

_NUM_MATCHES = 60


class _RandomDataGenerator(Random):
    def pick(self, values):
        """Return a random element of ``values``, or occasionally None."""
        return None if self.random() < 0.08 else self.choice(values)

    def count(self, max_value=3):
        return self.pick([-1, *range(max_value + 1), *range(max_value + 1)])

    def amount(self, scale=2):
        return self.pick([Decimal(n).scaleb(-scale) for n in (0, 10, 20, 35, 100, 250)])

    def player(self):
        return self.pick([*PLAYERS, "", "Not Registered"])

    def team(self):
        return self.pick([*TEAMS, "", "Strangers"])

    def match_no(self):
        return self.pick([*range(_NUM_MATCHES + 3), *[7] * 15, 2**40])

    def edition(self):
        return dict(zip(("competition_id", "year"), self.choice(EDITIONS)))

    def match(self, match_no):
        home, away = self.team(), self.team()
        return {
            "match_no": match_no,
            "match_type": self.pick(
                ["Group Stage", "Group Stage", "Knockouts", "Knockouts", ""]
            ),
            "group_name": self.pick(GROUPS),
            "home_team": home,
            "htg": self.count(2),
            "atg": self.count(4),
            "away_team": away,
            "winner": self.pick([home, away, "Draw"]),
            "potm": self.player(),
            "stadium": self.pick(STADIUMS),
            "city": self.pick(["Quay", ""]),
            "referee": self.pick(
                ["Ana Sol", "Ana Maria Sol", 'Ána Sol, "assisted by" Bo', " "]
            ),
            "result_in": self.pick(["FT", "FT", "AET", "Pen", "ft"]),
        }

    def statistics(self, _):
        count_columns = ("shots", "on_target", "bcm", "yellow_c", "red_c", "fouls")
        return {
            "match_no": self.match_no(),
            "team": self.team(),
            "possession": self.pick([-5, 39, 40, 46, 47, 53, 54, 60, 61, 120]),
            "xg": self.amount(),
        } | {name: self.count() for name in count_columns}

    def goal(self, goal_no):
        return {
            "goal_no": goal_no,
            "scored_for": self.team(),
            "scored_by": self.player(),
            "minute": self.pick(
                [-1, 0, 15, 16, 30, 45, 46, 48, 60, 75, 76, 90, 91, 125]
            ),
            "half": self.pick(["1", "1", "2", "2", "ET-1", "ET-2", "ET", "et-1", ""]),
            "assist_by": self.player(),
            "goal_type": self.pick(GOAL_TYPES),
            "scored_ag": self.team(),
            "match_no": self.match_no(),
        }

    def sheet_row(self, *metrics):
        keys = {
            "player_name": self.player(),
            "team_name": self.team(),
            "match_no": self.match_no(),
        }
        return keys | {
            name: self.amount() if name == "xg" else self.count(1) for name in metrics
        }

    def totals(self, *metrics):
        return (
            self.edition()
            | {"team": self.team()}
            | {name: self.amount(1) for name in metrics}
        )

    def fix(self, fix_id):
        kind = self.choice(["goal", "goal", "goal", "team", "stadium", "Team"])
        names = STADIUMS if kind == "stadium" else [*TEAMS, "Strangers"]
        return {
            "fix_id": fix_id,
            "kind": kind,
            "goal_no": self.pick(range(25)),
            "match_no": self.match_no(),
            "wrong_name": self.pick(names[1:5]),
            "right_name": self.pick(names),
        }

    def line(self, row, well_formed):
        fields = ["" if value is None else str(value) for value in row.values()]
        if not well_formed and self.random() < 0.5:
            fields[self.randrange(len(fields))] = self.choice(
                INVALID_NUMBERS + EDGE_CASE_NUMBERS
            )
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        line = buffer.getvalue().removesuffix("\r\n")
        malformed_lines = [
            "",
            line + ",",
            line.rpartition(",")[0],
            '"' + line,
            line.replace(",", ',x"', 1),
        ]
        return (
            line if well_formed or self.random() < 0.8 else self.choice(malformed_lines)
        )

    def delivery(self, delivery_id):
        well_formed = self.random() < 0.4
        metadata = self.choice(
            [self.edition(), self.edition(), {"competition_id": 9, "year": 2030}]
        )
        issued_at = datetime(2026, 8, self.randint(1, 3), tzinfo=timezone.utc)
        metadata |= {"delivery_id": delivery_id, "issued_at": issued_at}
        row_factories = dict(
            zip(FILE_SCHEMAS, (self.match, self.statistics, self.goal))
        )
        for file_name, make_row in (row_factories | {"notes.txt": self.goal}).items():
            if self.random() < (0.8 if file_name == "notes.txt" else 0.05):
                continue
            keys = self.sample(range(_NUM_MATCHES + 5), self.choice([0, 4, 8, 8]))
            if self.random() < 0.12:
                keys += [self.choice([*keys[:1], None])]
            data_lines = [self.line(make_row(key), well_formed) for key in keys]
            declared_count = (
                self.pick([len(data_lines)] * 20 + [0, 99])
                if file_name in row_factories
                else None
            )
            for line_no, line in enumerate(
                ["\N{BYTE ORDER MARK}ANY,Header", *data_lines], 1
            ):
                expected_rows = (
                    declared_count if line_no == 1 or self.random() < 0.1 else None
                )
                position = {"file_name": file_name, "line_no": line_no}
                yield metadata | position | {
                    "line": line,
                    "expected_rows": expected_rows,
                }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table. Only IDs and required columns are guaranteed valid."""
    rng = _RandomDataGenerator(seed)
    attack_metrics = ("goals", "assists", "xg", "bcm", "dribbles", "chances_created")
    team_metrics = (
        "avg_pos",
        "xg",
        "shots",
        "on_target",
        "bcm",
        "yellow_c",
        "red_c",
        "fouls",
    )
    lines = [line for delivery_id in range(30) for line in rng.delivery(delivery_id)]
    large_edition_teams = [f"Team {number}" for number in range(32)]
    large_edition_matches = [
        rng.match(100 + number)
        | {"home_team": home, "away_team": away, "competition_id": 1, "year": 2014}
        for number, (home, away) in enumerate(
            zip(large_edition_teams[::2], large_edition_teams[1::2])
        )
    ]
    null_score_match = dict(
        rng.match(200), htg=None, group_name="Final", competition_id=4, year=1
    )
    return {
        "teams": [
            {"team_id": number, "team_name": name, "manager": rng.player()}
            for number, name in enumerate(
                [*rng.sample(TEAMS, 4), "Cliff", "Cliff", *large_edition_teams]
            )
        ],
        "venues": [
            {
                "stadium_id": number,
                "stadium_name": name,
                "country": rng.pick(["Z", "Ä", "a", ""]),
            }
            for number, name in enumerate(rng.choices(STADIUMS[:4], k=4))
        ],
        "players": [
            {
                "player_id": 2**62 - number,
                "player_name": name,
                "player_age": rng.count(),
                "playing_role": rng.pick(ROLES),
                "team_name": rng.pick(TEAMS[:3]),
            }
            for number, name in enumerate(rng.choices(PLAYERS, k=30))
        ],
        "match_results": [
            rng.match(number) | rng.edition() for number in range(_NUM_MATCHES)
        ]
        + [*large_edition_matches, null_score_match],
        "match_stats": [rng.statistics(number) for number in range(600)],
        "goals": [rng.goal(number) for number in range(250)],
        "attack_stats": [rng.sheet_row(*attack_metrics) for _ in range(500)],
        "defence_stats": [
            rng.sheet_row("tackles", "recoveries", "gk_saves") for _ in range(500)
        ],
        "team_totals": [
            rng.totals(*team_metrics) | {"matches": rng.count(), "goals": rng.count()}
            for _ in range(50)
        ],
        "player_totals": [
            rng.totals(*attack_metrics, "tackles", "recoveries", "saves")
            | {"player": rng.player(), "player_position": rng.pick(ROLES)}
            for _ in range(100)
        ],
        "fixes": [rng.fix(number) for number in range(30)],
        "feed_lines": [line | {"line_id": number} for number, line in enumerate(lines)],
    }
