"""Column expressions used by the cleaning, feature and export jobs."""

from courtside.functions.scalars import (
    birth_from_age, birth_from_draft, birth_location, clamp_rating, college_or_blank,
    flag_url, height_inches, id_from_href, impute_weight, parse_birth_date, safe_ratio,
    season_age, season_label,
)
