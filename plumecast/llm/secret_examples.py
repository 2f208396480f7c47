"""Synthetic labelled findings for training a new forest on common credential formats and false positives.

All values come from a seeded random generator; none is a real credential.
"""

from collections.abc import Iterator
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

HEX = "0123456789abcdef"
BASE32 = ascii_uppercase + "234567"
BASE62 = ascii_letters + digits
BASE64 = BASE62 + "+/"

# Common words from prose and source code, used to generate contexts and identifiers.
WORDS = """about access account address after application archive before buffer build button cache change client column
common config connection content context controller create current database default delete document element engine error
event factory field file filter first format from function general group handler header here image index information
input instance interface item language layer length list local manager message method model module name network number
object option output page parser people process provider query reader record release report request response result
server service session settings should source state station storage stream string system table target that their there
this time update user value view when which window with worker would writer""".split()

SECRET_NAMES = "password passwd db_password secret client_secret token access_token auth_token api_key apiKey".split()
HARMLESS_NAMES = "commit revision sha1 sha256 md5 checksum digest etag uuid request_id build_id".split()
PATHS = (
    "",
    "",
    "src/app.py",
    "config/settings.yml",
    ".env",
    "docs/readme.md",
    "tests/data.json",
    "yarn.lock",
)


def generate_synthetic_findings(
    n_per_template: int = 60, seed: int = 42
) -> Iterator[dict]:
    """Yield records with ``value``, ``before``, ``after``, ``path`` and ``is_secret``."""
    generator = _ExampleGenerator(seed)
    for _ in range(n_per_template):
        for is_secret, examples in (
            (True, generator.secrets()),
            (False, generator.look_alikes()),
        ):
            for before, value, after in examples:
                context = {
                    "before": f"{generator.prose()} {before}",
                    "after": f"{after} {generator.prose()}",
                }
                yield {
                    "value": value,
                    **context,
                    "path": generator.choice(PATHS),
                    "is_secret": is_secret,
                }


class _ExampleGenerator(Random):
    def secrets(self) -> list[tuple[str, str, str]]:
        issuer_tokens = [
            self.choice(["AKIA", "ASIA"]) + self.string(BASE32, 16),
            "AKIA"
            + self.string(self.choice([ascii_uppercase, ascii_uppercase + digits]), 16),
            self.choice(["ghp_", "gho_", "npm_", "hf_"]) + self.string(BASE62, 36),
            self.choice(["sk_live_", "glpat-"]) + self.string(BASE62, 20, 24),
            f"xoxb-{self.string(digits, 12)}-{self.string(digits, 12)}-{self.string(BASE62, 24)}",
            "AIza" + self.string(BASE62 + "-_", 35),
            ".".join("eyJ" + self.string(BASE62, 30, 90) for _ in range(3)),
        ]
        generic_secrets = [
            self.string(HEX, 12, 64),
            self.string(HEX, self.choice([32, 40, 64])),
            self.string(BASE62, 8, 48),
            self.string(BASE64, 40),
            self.string(ascii_lowercase + digits, 8, 32),
            self.string(BASE62 + "!#*@", 8, 20),
            self.choice(WORDS).title()
            + self.string(digits, 2, 4)
            + self.choice(["", "!"]),
            self.uuid(),
        ]
        return [
            *(
                self.choice([("", value, ""), self.assign(SECRET_NAMES, value)])
                for value in issuer_tokens
            ),
            *(self.assign(SECRET_NAMES, value) for value in generic_secrets),
            ("", self.string(BASE62, 32, 48), ""),
            (
                "Authorization: Bearer ",
                self.string(self.choice([HEX, BASE62]), 24, 64),
                "",
            ),
            (
                f"postgres://{self.choice(WORDS)}:",
                self.string(BASE62, 6, 24),
                "@db.example.com/main",
            ),
            (
                "-----BEGIN PRIVATE KEY-----\n",
                "\n".join(self.string(BASE64, 64) for _ in range(6)),
                "\n-----END",
            ),
        ]

    def look_alikes(self) -> list[tuple[str, str, str]]:
        placeholders = [
            self.choice(
                [
                    "changeme",
                    "password",
                    "example",
                    "REDACTED",
                    "[SECRET]",
                    "required",
                    "string",
                ]
            ),
            self.choice(["x", "X", "*", "0"]) * self.randint(8, 32),
            self.choice(["your_{}_here", "<{}>", "${{{}}}", "{{{{{}}}}}"]).format(
                self.choice(SECRET_NAMES)
            ),
            self.choice(["settings.{}", "get_{}(", "os.environ[", "self._{}"]).format(
                self.choice(SECRET_NAMES)
            ),
            "".join(self.words(1, 2)),
            "AKIA" + self.string(BASE32, 9) + "EXAMPLE",
        ]
        standalone_values = [
            self.string(HEX, self.choice([32, 40, 64])),
            self.string(digits, 16, 20),
            self.uuid(),
            "".join(word.title() for word in self.words(3, 5))
            + self.choice(["", "2", "V3"]),
            "_".join(self.words(3, 5)),
            self.choice(["_", ""]).join(self.words(3, 4)).upper(),
            "".join(
                self.choice(ascii_uppercase) + self.choice("AEIOUNR")
                for _ in range(self.randint(8, 12))
            ),
            "-".join([*self.words(3, 5), self.string(digits, 4)]),
            "/".join(self.words(3, 5)),
        ]
        return [
            *(self.assign(SECRET_NAMES, value) for value in placeholders),
            *(("", value, "") for value in standalone_values),
            self.assign(
                HARMLESS_NAMES, self.string(HEX, self.choice([16, 32, 40, 64]))
            ),
            self.assign(
                HARMLESS_NAMES, self.choice([self.uuid(), self.string(BASE62, 16, 44)])
            ),
            ("integrity ", f"sha512-{self.string(BASE64, 86)}==", ""),
            ("data:image/png;base64,", self.string(BASE64, 60, 400), ""),
            (
                "https://example.",
                f"com/{self.choice(WORDS)}/{self.string(BASE62, 11, 40)}",
                self.choice(["", ".html"]),
            ),
            (
                f"postgres://{self.choice(WORDS)}:",
                self.choice(["password", "pass", "${PASSWORD}"]),
                "@localhost/main",
            ),
        ]

    def assign(self, names: list[str], value: str) -> tuple[str, str, str]:
        name = self.choice([str, str.upper])(self.choice(names))
        quote = self.choice(["", '"', "'"])
        return f"{name}{self.choice(['=', ' = ', ': '])}{quote}", value, quote

    def string(self, alphabet: str, min_length: int, max_length: int = 0) -> str:
        return "".join(
            self.choices(
                alphabet, k=self.randint(min_length, max(min_length, max_length))
            )
        )

    def uuid(self) -> str:
        return "-".join(self.string(HEX, size) for size in (8, 4, 4, 4, 12))

    def words(self, min_words: int, max_words: int) -> list[str]:
        return self.choices(WORDS, k=self.randint(min_words, max_words))

    def prose(self) -> str:
        return " ".join(self.words(0, 4))
