"""Small test tables with skewed keys, ties, duplicates and edge-case values. All data, valid or malformed, is synthetic."""

import io
import json
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
DEFAULT_CREATED_AT = "Tue Mar 06 09:05:01 +0200 2018"


def make_post(text="solar", name="ann", created_at=DEFAULT_CREATED_AT, **overrides):
    return json.dumps(
        {"created_at": created_at, "text": text, "user": {"screen_name": name}}
        | overrides
    )


def to_stata_bytes(pdf, **options):
    buffer = io.BytesIO()
    pdf.to_stata(buffer, write_index=False, version=114, **options)
    return buffer.getvalue()


EDGE_CASE_PAYLOADS = [
    *[
        "",
        " \t\r\n",
        "null",
        "[]",
        "17",
        "plain text",
        "{}",
        '{"text":"solar"',
        "{'text': 'solar'}",
    ],
    *[
        make_post() + " trailing",
        make_post() + make_post(),
        make_post() + "," + make_post(),
        f"[{make_post()}]",
        f"  {make_post()}\n",
    ],
    *[
        make_post(text=None),
        make_post(text=5),
        make_post(text=["solar"]),
        make_post(name=7),
        make_post(user="ann"),
        make_post(created_at=1),
    ],
    *[
        make_post(text="", name=""),
        make_post(name="n" * 20),
        make_post(name="n" * 21),
        make_post("😀" * 280),
        make_post("x" * 280 + " "),
    ],
    *[
        make_post(text)
        for text in [
            "#Solar!",
            "solarium",
            "solar_farm",
            "solaré",
            "ésolar",
            "HIKE\nthe rent",
            "rent",
        ]
    ],
    *[
        make_post("CAFÉ solar-rent"),
        make_post("cafe 50% https://x #tag"),
        make_post("no", quoted=json.loads(make_post(name="bo"))),
    ],
    *[
        make_post(created_at=timestamp)
        for timestamp in [
            "",
            "Wed Feb 30 11:02:45 +0000 2018",
            "Tue Mar 06 24:00:00 +0000 2018",
        ]
    ],
    *[
        make_post(created_at=timestamp)
        for timestamp in [
            "Sun Feb 29 23:59:59 -0930 2020",
            DEFAULT_CREATED_AT + "\n",
            "Tue Mar 6 09:05:01 +0200 2018",
        ]
    ],
    make_post(
        id=2**63 - 1,
        lang="",
        share_count="100+",
        user={"screen_name": "é", "followers_count": "n/a", "verified": True},
    ),
    make_post(
        id=2**63,
        lang=None,
        share_count=1.5,
        user={"followers_count": 2**53 + 1, "verified": "n/a"},
    ),
]


class _EdgeCaseTableBuilder:
    def __init__(self):
        self.random = np.random.default_rng(7)

    def ids(self, size):
        """Return unique, shuffled IDs large enough to collide if cast to double."""
        return (2**60 + 3 * self.random.permutation(size)).tolist()

    def pick(self, size, *values):
        return [values[index] for index in self.random.integers(len(values), size=size)]

    def spoil(self, values, *edge_cases, share=0.06):
        replacements = self.pick(len(values), *edge_cases)
        return [
            new if self.random.random() < share else old
            for old, new in zip(values, replacements)
        ]

    def hot(self, values, hot_value):
        return self.spoil(values, hot_value, share=1 / 3)

    def times(self, size, days):
        offsets = self.random.integers(days * 86_400 * 10**6, size=size).tolist()
        return [
            datetime(2018, 10, 1) + timedelta(microseconds=offset) for offset in offsets
        ]

    def whole(self, size, low, high):
        return self.random.integers(low, high, size).tolist()

    def listings(self, size, deal_types):
        sample, inject = self.pick, self.spoil
        columns = {
            "seller_id": inject(self.hot(self.whole(size, 0, 40), 7), None),
            "ref_code": inject(
                [f"R{code}" for code in self.whole(size, 0, 200)], None, "", "r1"
            ),
            "price": inject(
                self.random.lognormal(5, 0.5, size).round(1).tolist(),
                None,
                NAN,
                INF,
                0.0,
            ),
            "price_change": sample(size, 0.0, -0.0, 0.0, -3.5, 2.0, NAN, None),
            "qty": inject(self.whole(size, 1, 21), None),
            "visits": inject(self.whole(size, 0, 500), None),
            "grade": sample(size, "a", "A", "b", "", "None", "x.y `z`", None),
            "listed": inject(self.times(size, 200), None),
            "updated": sample(
                size, None, None, datetime(1970, 1, 1), datetime(2019, 3, 10, 2, 30)
            ),
            "deal": sample(size, *deal_types, None),
            "heating": sample(size, "Gas", "Oil", "oil", "Écö  Pump", None),
            "city": sample(
                size,
                "Port Ann",
                "port ann",
                "Port  Ann ",
                "",
                "é",
                "e\u0301",
                *"abcdefghijklmnopqrs",
                None,
            ),
            "rooms": inject(
                sample(size, *"123456"),
                " 4 ",
                "\t4",
                "4\n",
                "1e1",
                "1e999",
                "1d",
                "NaN",
                ".",
                "４",
                None,
                share=0.3,
            ),
            "size_text": inject(
                [f"{area} m²" for area in self.whole(size, 20, 200)],
                "10-20",
                "1,200",
                "a. 7",
                "-.5x3.",
                "55",
                None,
                share=0.3,
            ),
            "blurb": sample(
                size,
                "GARDEN\nsea view",
                "a garden (new)",
                "2bed BALCONY",
                "new",
                "x " * 3000 + "3 bed Lake View",
                "",
                None,
            ),
            "blank": pa.nulls(size, pa.string()),
            "sold": sample(size, 0, 1, 1, None),
        }
        row_indices = self.spoil(self.hot(range(size), 0), None, share=0.02)
        return (
            pa.table(columns)
            .take(row_indices)
            .add_column(0, "row_id", pa.array(self.ids(size)))
        )

    def sheet_rows(self, size):
        header = ["a.b `c`", "A.B `C`", None, "", "line_no"]
        cell_values = [
            ["R1", "r1", "R2", "", None],
            ["May", None],
            [" 5 ", "1e2", "n/a", None],
            ["Bo", None],
            ["", "x"],
        ]
        return {"line_no": [5, -3, 9, 7, *self.ids(size)]} | {
            f"c{i}": ["x", name, name, None, *self.pick(size, *cell_values[i])]
            for i, name in enumerate(header)
        }

    def wage_survey(self, size):
        def sample_rounded_normal(mean, stddev):
            return self.random.normal(mean, stddev, size).round()

        columns = {
            name: sample_rounded_normal(*params)
            for name, params in {
                "iq": (100, 15),
                "kww": (35, 7),
                "schooling": (13, 2),
            }.items()
        }
        columns |= {
            "experience": abs(sample_rounded_normal(12, 6)),
            "tenure": abs(sample_rounded_normal(4, 4)),
        }
        columns["age"] = (
            columns["schooling"] + columns["experience"] + sample_rounded_normal(6, 0.6)
        )
        columns |= {
            "weekly_hours": sample_rounded_normal(40, 5),
            "children": abs(sample_rounded_normal(1, 1)),
            "savings": sample_rounded_normal(0, 300) / 10,
        }
        columns["lwage"] = np.log(
            np.exp(
                5
                + 0.01 * columns["iq"]
                + 0.06 * columns["schooling"]
                + sample_rounded_normal(0, 30) / 100
            ).round(-1)
        )
        dirty_columns = {
            name: self.spoil(values.tolist(), None, NAN, -INF, share=0.02)
            for name, values in columns.items()
        }
        waves = pa.array(
            self.pick(size, 2015, 2016, 2017, 2018, 2019, None), pa.int32()
        )
        return {
            "person_id": self.ids(size),
            "wave": waves,
            "sector": self.pick(size, "a", "b", None),
        } | dirty_columns

    def survey_files(self):
        def make_responses(size):
            responses = (
                pd.DataFrame(self.wage_survey(size))
                .replace(-INF, NAN)
                .rename(columns={"iq": "IQ", "kww": "KWW"})
            )
            return responses[
                ["IQ", "KWW", "schooling", "experience", "sector", "lwage"]
            ].fillna({"sector": ""})

        valid_bytes = to_stata_bytes(make_responses(150))
        contents = [
            *[
                valid_bytes,
                valid_bytes,
                valid_bytes[:-5],
                valid_bytes[:60],
                b"",
                b"upload failed",
                to_stata_bytes(make_responses(3).iloc[:0]),
            ],
            to_stata_bytes(
                make_responses(150)
                .astype({"lwage": "float32"})
                .iloc[:, ::-1]
                .assign(extra=1),
                byteorder="big",
            ),
            to_stata_bytes(make_responses(100).drop(columns="experience")),
        ]
        return {
            "file_id": self.ids(len(contents)),
            "file_name": ["same.dta"] * len(contents),
            "file_bytes": contents,
        }

    def vectors(self, size):
        points = (
            self.random.normal(size=(size, 6)) * [1, 1, 0.3, 0.3, 0.2, 0.2] * 64
        ).round() / 64
        noisy = points[:, :2] + self.random.normal(0, 0.15, (size, 2))
        labels = np.where(
            np.hypot(*noisy.T) < 1,
            2,
            np.where(noisy[:, 0] > 0, np.where(noisy[:, 1] > 0, 10, 11), 5),
        )
        return points.tolist(), labels.tolist()

    def feature_vectors(self, size):
        points, labels = self.vectors(size)
        row_indices = self.hot(range(size), 0)
        invalid_vectors = [
            None,
            [],
            [1.0] * 5,
            [1.0] * 7,
            [None] + [1.0] * 5,
            [NAN] * 6,
            [1.0] * 5 + [-INF],
        ]
        return {
            "vec_id": self.ids(size),
            "features": self.spoil(
                [points[i] for i in row_indices], *invalid_vectors, share=0.03
            ),
            "label": pa.array(
                self.spoil(
                    [labels[i] for i in row_indices], None, None, None, 5, share=0.15
                ),
                pa.int32(),
            ),
        }

    def model_scores(self, n_cases):
        model_names = ["bayes", "kernel", "linear", "nearest", "tree", "unweighted"]
        rows = [
            (case_id, name)
            for case_id in self.ids(n_cases)
            for name in model_names
            if self.random.random() < 0.85
        ]

        def make_score_arrays(sample_scores, supported_models):
            edge_cases = [
                None,
                [],
                [0.5] * 3,
                [None, 0.2, 0.2, 0.6],
                [NAN] * 4,
                [0.0] * 4,
                [0.5, 0.5, 0.0, -0.0],
            ]
            values = self.spoil(
                self.hot([sample_scores().round(1).tolist() for _ in rows], [0.25] * 4),
                *edge_cases,
                share=0.15,
            )
            return [
                value if name in supported_models else None
                for value, (_, name) in zip(values, rows)
            ]

        return {
            "case_id": [case_id for case_id, _ in rows],
            "model": [name for _, name in rows],
            "label": self.pick(len(rows), *"aaabbcd", "other", None),
            "weight": self.pick(len(rows), 1.0, 2.5, 0.0, -1.0, NAN, INF, None),
            "probability": make_score_arrays(
                lambda: self.random.dirichlet([0.4] * 4), set(model_names) - {"kernel"}
            ),
            "margin": make_score_arrays(
                lambda: self.random.normal(size=4), {"kernel", "linear"}
            ),
        }

    def tables(self):
        sample, inject = self.pick, self.spoil
        usernames = [f"user{i}" for i in range(30)]
        payloads = EDGE_CASE_PAYLOADS * 2 + [
            make_post(text, name)
            for text, name in zip(
                sample(400, "solar", "hike rent #up", "other 5%"),
                self.hot(sample(400, *usernames), "Ann"),
            )
        ]
        new_listings = self.listings(
            120, ["FOR SALE", "Swap ", "Rent To Own", "to let"]
        ).drop(["visits", "heating", "blank"])
        cv_scores = {
            "bayes": [0.6, 0.6],
            "nearest": [0.5, 0.6, 0.7],
            "kernel": [0.7, NAN],
            "linear": [0.3, 0.4, None],
            "tree": [0.0],
        }
        return {
            "listings": self.listings(600, ["For Sale", "for sale", "Swap", "To Let"]),
            "new_listings": new_listings.append_column(
                "energy_class", pa.array(sample(120, "A", None))
            ),
            "sellers": {
                "seller_id": list(range(5, 45)),
                "seller_name": sample(40, "Ann", None),
                "city": sample(40, "Port Ann", None),
                "rating": sample(40, 4.0, 4.5, NAN, INF, None),
            },
            "sheet_rows": self.sheet_rows(150),
            "wage_survey": self.wage_survey(900),
            "survey_files": self.survey_files(),
            "feature_vectors": self.feature_vectors(900),
            "landmarks": {
                "landmark_id": [1, 2, 3, 4, 5],
                "features": [*self.vectors(4)[0], [1.0]],
                "alpha": [0.05, 0.5, 1.0, 0.2, 0.9],
                "side": pa.array([1, -1, 1, -1, 1], pa.int32()),
            },
            "model_scores": self.model_scores(200),
            "model_rounds": pa.Table.from_pylist(
                [
                    {"model": name, "round_no": round_no, "cv_score": score}
                    for name, scores in cv_scores.items()
                    for round_no, score in enumerate(scores, start=1)
                ]
            ),
            "post_feed": {
                "seq": self.ids(len(payloads)),
                "received_at": self.times(len(payloads), 3),
                "payload": payloads,
            },
            "post_archive": {
                "posted_at": inject(sample(400, *self.times(9, 4)), None),
                "username": inject(
                    self.hot(sample(400, *usernames), "a.b"),
                    None,
                    "USER1",
                    "a name longer than its width",
                ),
                "tweet": sample(
                    400,
                    "@user1 @user12 http://x",
                    "@a.b #a",
                    "@axb #1",
                    "@USER2",
                    "long " * 100,
                    "",
                    None,
                ),
            },
            "documents": {
                "doc_id": [1, 2, 3],
                "lang": ["en", None, "fr"],
                "n_chars": [5, None, 7],
            },
            "labels": {
                "doc_id": [2, 3, 4],
                "quality": [None, 1, None],
                "toxic": [None, 0, None],
            },
            "embeddings": embeddings(700),
        }


def embeddings(n_rows):
    """Generate random 64-dimensional embeddings: about a third identical, a fifth unlabelled and a few invalid."""
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(n_rows, 64)).tolist()
    vectors[::3] = [vectors[0]] * len(vectors[::3])
    vectors[10:16] = [
        None,
        [],
        [1.0] * 63,
        [None, *vectors[1][1:]],
        [NAN] * 64,
        [INF, *vectors[1][1:]],
    ]
    return {
        "vec_id": [10 * i * (2**33 + 1) for i in range(n_rows)],
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
        "label": pa.array(
            rng.integers(4, size=n_rows), pa.int32(), mask=rng.random(n_rows) < 0.2
        ),
    }


def write_edge_case_tables(output_dir: Path) -> Path:
    """Write each table as a directory of three Parquet part files."""
    for name, columns in _EdgeCaseTableBuilder().tables().items():
        table = pa.table(columns)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                table.take(np.arange(part, len(table), 3)),
                output_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return output_dir
