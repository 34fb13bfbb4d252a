"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

LISTING_COLUMNS = (
    "seller_id ref_code price price_change qty visits grade listed updated deal heating city rooms "
    "size_text blurb blank sold"
).split()
CLASSES = "['a', 'b', 'c', 'd']"


def finite_or_null(expr: str) -> str:
    """Build an expression that replaces non-finite values with null."""
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def all_finite(*exprs: str) -> str:
    """Build a predicate that checks whether all expressions are finite."""
    return " AND ".join(f"isfinite({expr})" for expr in exprs)


def complete(vector: str, size: int) -> str:
    """Build a predicate that checks whether ``vector`` has exactly ``size`` elements, all finite."""
    return f"(len({vector}) = {size} AND len(list_filter({vector}, lambda x: isfinite(x))) = {size})"


def number(text: str) -> str:
    """Build an expression that parses space-trimmed text as a finite decimal number, or null if invalid."""
    pattern = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
    return finite_or_null(
        f"(CASE WHEN regexp_full_match({text}, {pattern}) THEN try_cast(trim({text}) AS DOUBLE) END)"
    )


def first_number(text: str) -> str:
    """Build an expression that parses the first sequence of digits, '-' and '.' as a number, or null if invalid."""
    return number(f"regexp_extract({text}, '[-0-9.]+')")


def days_before_2019(timestamp: str) -> str:
    """Build an expression for the fractional days from ``timestamp`` to 2019-01-01."""
    return f"((epoch_us(TIMESTAMP '2019-01-01') - epoch_us({timestamp})) / 86400e6)"


def nan_to_null_sql(table: str) -> str:
    """Build a subquery that replaces NaN with null in a listings table's price columns."""
    replacements = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}"
        for name in ("price", "price_change")
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def contains_words(*words: str) -> str:
    """Build a predicate that checks whether a tweet in :data:`PARSED_RECORDS` contains all the lowercase ``words``."""
    return f"list_has_all(regexp_extract_all(lower(tweet), '[\\p{{L}}\\p{{N}}_]+'), {list(words)})"


def _extract_json_string(path: str) -> str:
    return f"CASE WHEN json_type(object, '$.{path}') = 'VARCHAR' THEN object ->> '$.{path}' END"


# All feed records with their parsed fields, plus a rejection reason for those that are not valid posts.
PARSED_RECORDS = rf"""(
    WITH valid AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS value FROM post_feed),
    objects AS (SELECT *, CASE WHEN json_type(value) = 'OBJECT' THEN value END AS object FROM valid),
    fields AS (
        SELECT *, {_extract_json_string("text")} AS tweet, {_extract_json_string("user.screen_name")} AS username,
               {_extract_json_string("created_at")} AS written
        FROM objects),
    dated AS (
        SELECT *, CASE WHEN regexp_full_match(written,
                       '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{{2}} \d\d \d\d:\d\d:\d\d [+-]\d{{4}} \d{{4}}')
                  THEN try_strptime(written[5:20] || written[27:30], '%b %d %H:%M:%S %Y')
                       - to_minutes((written[21] || '1')::INT * (written[22:23]::INT * 60 + written[24:25]::INT))
                  END AS posted_at
        FROM fields)
    SELECT *, CASE WHEN regexp_full_match(payload, '[ \t\r\n]*') THEN 'blank'
                   WHEN object IS NULL THEN 'not_object'
                   WHEN tweet IS NULL OR username IS NULL OR written IS NULL THEN 'missing_field'
                   WHEN posted_at IS NULL THEN 'bad_time' END AS reason
    FROM dated)"""

# Model scores with a valid label and probability vector, plus the maximum probability and predicted class.
MODEL_PREDICTIONS = f"""(
    SELECT *, list_max(probability) AS top, {CLASSES}[list_position(probability, list_max(probability))] AS said
    FROM model_scores WHERE label IN ('a', 'b', 'c', 'd') AND {complete("probability", 4)})"""

VALID_VECTORS = f"(SELECT * FROM feature_vectors WHERE {complete('features', 6)})"
