"""Generator for a small random dataset with a high proportion of edge cases.

All data is synthetic, and much of it is deliberately malformed.
"""

from datetime import timedelta
from random import Random

from tests import builders

WORDS = """
    good GOOD Good great bad BAD awful meh naïve NAÏVE very VERY slightly not isn't but BUT the is a
    robot arm knee gait motor robot arm 10 20 ٣٤ x y really cool looks like pretty much snake_case
    привет мир 機械 😀 (good) bad, good! ?? ... - @good <b> www.example.test
""".split()
SPACES = [" "] * 12 + [
    "  ",
    *map(chr, (0x09, 0x0A, 0x1F, 0x85, 0xA0, 0x200B, 0x2028, 0x3000)),
]
SPAM = [f"Visit HTTP://offer{n}.example.test" for n in range(6)] + [
    "one and the same long comment"
]
CATEGORIES = ["teardowns"] * 4 + [
    "demos",
    "demos",
    "Demos",
    "All",
    "",
    "é",
    "😀",
    "Ａ",
    None,
]
VIDEOS = ["hot"] * 8 + [f"v{n}" for n in range(16)] + ["V1", "", "a.json", "é 😀"]
AUTHORS = [f"user{n}" for n in range(40)] + ["", "User1"]
BAD_TIMES = [
    "2025-02-30T00:00:00Z",
    "2025-08-01 12:00:00",
    "2025-08-01T12:00:00+01:00",
    "",
    None,
]
BAD_FIELDS = {
    "comment_id": [None, 17, ""],
    "video_id": [None, 5],
    "author": [None, 3],
    "text": [None, 42],
    "like_count": [None, "1.2K", "7", "-3", 2**31, -(2**31), 1.5, True, ""],
    "reply_count": [None, "many", "2", 2**40],
    "published_at": BAD_TIMES,
    "updated_at": [*BAD_TIMES, builders.NOON, builders.NOON],
    "Like_Count": ["ignored"],
    "extra": [{"nested": [1, None]}],
}
BAD_JSON = [
    None,
    "",
    " ",
    "null",
    "42",
    "[]",
    '[{"text": ""}]',
    "{} {}",
    "{'a': 1}",
    '{"a": 1',
]


def text(rng: Random) -> str | None:
    if rng.random() < 0.12:
        return rng.choice([None, "", "  ", *SPAM])
    length = rng.choice([1, 2, 3, 5, 8, 13, 60])
    return "".join(rng.choice(WORDS) + rng.choice(SPACES) for _ in range(length))


class EdgeCaseDataset:
    """Generates the landing tables from a random seed."""

    def __init__(self, seed: int):
        self._random = Random(seed)
        self._pick = self._random.choice

    def tables(self) -> dict[str, list[dict]]:
        video_ids = sorted(set(VIDEOS))
        comments_by_video = {
            video_id: [self._record() for _ in range(self._pick([0, 4, 25]))]
            for video_id in video_ids
        }
        return {
            "stored_comments": [self._stored(f"c{n}") for n in range(400)],
            "video_documents": self._documents(comments_by_video),
            "comment_messages": [self._message(n * 3 - 50) for n in range(300)],
            "comment_pages": [
                page
                for entry in comments_by_video.items()
                for page in self._pages(*entry)
            ],
            "video_responses": [
                self._response(video_id) for video_id in video_ids[1:] + video_ids[::3]
            ],
            "video_catalog": self._catalog(video_ids),
            "manual_reviews": [self._review() for _ in range(250)],
        }

    def _sometimes(self, default, *edge_cases):
        return self._pick(edge_cases) if self._random.random() < 0.1 else default

    def _id(self) -> str:
        return f"c{self._sometimes(self._random.randrange(200, 600), 1, 500)}"

    def _time(self):
        day = self._pick(
            [self._random.randrange(-3, 40), self._pick([0, 12, 13, 25, 152, 153])]
        )
        hours = self._pick([0, 0, 6, 11, 18])
        seconds = self._pick([0, 0, 0, -1, 1])
        return builders.utc_datetime("2025-07-01") + timedelta(
            days=day, hours=hours, seconds=seconds
        )

    def _clean_record(self) -> dict:
        return builders.record(
            self._id(),
            text(self._random),
            video_id=self._pick(VIDEOS),
            category=self._pick(CATEGORIES),
            author=self._pick(AUTHORS),
            like_count=self._sometimes(self._pick([0, 1, 1, 9]), 2**31 - 1, -5),
            reply_count=self._pick([0, 0, 2]),
            published_at=f"{self._time():%Y-%m-%dT%H:%M:%SZ}",
        )

    def _record(self) -> dict:
        record = self._clean_record()
        while self._random.random() < 0.3:
            field = self._pick(list(BAD_FIELDS))
            record[field] = self._pick(BAD_FIELDS[field])
            if record[field] is None and self._pick([True, False]):
                del record[field]
        return record

    def _stored(self, comment_id: str) -> dict:
        row = (
            builders.stored(comment_id)
            | self._clean_record()
            | {"published_at": self._time()}
        )
        row |= self._sometimes(
            {}, {"author": self._pick(AUTHORS[:3]), "text": SPAM[-1]}
        )
        row_with_nulls = {
            name: self._sometimes(value, None) for name, value in row.items()
        }
        return row_with_nulls | {"comment_id": comment_id, "video_id": row["video_id"]}

    def _message(self, offset: int) -> dict:
        sent_at = self._time() + timedelta(microseconds=self._random.randrange(10**6))
        return builders.make_message(
            offset, self._sometimes(self._record(), *BAD_JSON), sent_at
        )

    def _documents(self, comments_by_video: dict[str, list[dict]]) -> list[dict]:
        titles = [
            None,
            "",
            7,
            "x" * 60,
            "😀" * 61,
            "word " * 20,
            " " + "y" * 70,
            "a b\n" * 20,
        ]
        files = [
            builders.document(
                video_id,
                self._sometimes(comments, None, [None], [1], {}, "", [*comments, "{}"]),
                video_id=self._sometimes(video_id, None, "hot"),
                category=self._pick(CATEGORIES),
                video_title=self._pick(titles),
                total_comments=self._pick(
                    [len(comments), "3", 2.5, "many", None, 2**40]
                ),
            )
            for video_id, comments in comments_by_video.items()
        ]
        files[3]["body"] = files[3]["body"][:-2]
        duplicates = [
            file | {"file_name": file["file_name"].upper()} for file in files[-3:]
        ]
        malformed = [
            {"file_name": f"bad{n}.json", "body": body}
            for n, body in enumerate(BAD_JSON)
        ]
        return files[:-1] + duplicates + malformed

    def _pages(self, video_id: str, saved_comments: list[dict]) -> list[dict]:
        existing_ids = [
            str(record["comment_id"])
            for record in saved_comments
            if record.get("comment_id")
        ]

        def make_item() -> dict:
            record = self._clean_record()
            if existing_ids and self._random.random() < 0.8:
                record["comment_id"] = self._pick(existing_ids)
            corruptions = [{name: None} for name in record] + [{"like_count": 2**31}]
            return record | self._sometimes(
                {}, *corruptions, {"published_at": self._pick(BAD_TIMES)}
            )

        def simulate_fetch(page_count: int) -> list[dict]:
            contents = [
                [make_item() for _ in range(self._pick([0, 1, 4]))]
                for _ in range(page_count)
            ]
            return builders.pages(
                video_id, *(self._sometimes(c, c, 403, 500, None) for c in contents)
            )

        page_count = self._pick([0, 1, 3, 4, 8, 12])
        fetched_pages = simulate_fetch(page_count) + simulate_fetch(page_count)[::3]
        edge_cases = [{"next_page_token": ""}, {"http_status": None}, {"page_no": 0}]
        edge_cases += [{"page_no": 2**31 - 1}, {"thread_items": [None, {"id": "bare"}]}]
        return [
            page | self._sometimes({}, {}, {}, *edge_cases) for page in fetched_pages
        ]

    def _response(self, video_id: str) -> dict:
        row = builders.response(
            video_id,
            self._sometimes(200, 403, 500, None),
            published_at=self._sometimes(
                f"{self._time():%Y-%m-%dT%H:%M:%SZ}", *BAD_TIMES
            ),
            channel_title=self._pick(["One", "one", "", None]),
            default_audio_language=self._pick(
                ["en", " EN -US", "ar", "", "-x", None, None]
            ),
        )
        for item in row["video_items"] or []:
            views = self._pick([None, 5, 5, 80, 2**62, 2**62 + 1])
            item["stats"] = {
                "view_count": views,
                "like_count": self._pick([None, 1, 2, 3]),
            }
        return row | self._sometimes({}, {"video_items": []}, {"video_items": [None]})

    def _catalog(self, video_ids: list[str]) -> list[dict]:
        candidate_ids = [*video_ids, None]
        blocks = [
            builders.block(
                block_no,
                self._pick(CATEGORIES),
                *self._random.choices(candidate_ids, k=9),
            )
            for block_no in (40, -2, 7, 2**40, 8, 9)
        ]
        empty_video_lists = [None, [], [None]]
        return blocks + [
            {"block_no": n, "videos": videos}
            for n, videos in enumerate(empty_video_lists)
        ]

    def _review(self) -> dict:
        labels = [
            "positive",
            "neutral",
            "negative",
            "Positive ",
            "\tNEGATIVE\xa0",
            "unsure",
            None,
        ]
        return {
            "comment_id": self._sometimes(self._id(), None),
            "reviewer_id": self._pick([1, 2, 3, None]),
            "manual_label": self._pick(labels),
            "reviewed_at": self._pick(
                [None, builders.utc_datetime("2025-09-01"), self._time()]
            ),
        }
