"""Regular expressions (Java syntax, as ``rlike`` and ``regexp_*`` use them) and keyword
lists whose values define what the checks and features accept."""

# White space as Python's str.isspace() defines it: ASCII controls \t \n \v \f \r,
# the separators \x1c-\x1f, space, NEL, NBSP, OGHAM SPACE MARK, EN QUAD..HAIR SPACE,
# LINE SEPARATOR, PARAGRAPH SEPARATOR, NARROW NBSP, MEDIUM MATHEMATICAL SPACE, IDEOGRAPHIC SPACE.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A text of printable ASCII characters, tabs and line ends only.
PLAIN_TEXT = r"^[\t\n\r -~]*+\z"

# A well-formed commit id: exactly forty lower-case hexadecimal characters.
SHA = r"^[a-f0-9]{40}\z"

# An issue reference: '#' followed by a Unicode decimal digit.
ISSUE_REF = r"#\p{Nd}"

# A pull-request reference, in any case, anywhere in the message.
PR_REF = "(?i)PR|pull request"

# The domain of an email address: everything after the first '@' that has text after it.
EMAIL_DOMAIN = r"(?s)@(.+)"

# Company addresses; unanchored and case-sensitive, the dots match any character.
COMPANY_DOMAIN = "python.org|github.com"

# An acceptable author email address; nothing may follow the top-level domain.
EMAIL_ADDRESS = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\z"

# An ISO-8601 instant with seconds and a 'Z' or +HH:MM / -HH:MM offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})\z"
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"

# RFC 3339 time of a log entry: date, 'T', time, optional fraction, 'Z' or an offset.
RFC3339 = r"^\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})\z"

# Substrings of the container names that belong to the platform (matched case-sensitively).
PLATFORM_CONTAINER_KEYWORDS = (
    "analytics",
    "platform",
    "pipeline",
    "dbt",
    "mlflow",
    "postgres",
    "minio",
    "grafana",
    "loki",
    "promtail",
)
