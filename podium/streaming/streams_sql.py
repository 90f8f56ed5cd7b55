"""DuckDB SQL stating what the enriched output over the merged entries returns."""

from podium.plans.pipeline_sql import BLOCKS
from podium.sources.feed_sql import MERGED_CTE

_RAW_FROM_MERGED = BLOCKS["raw"].replace("FROM athlete_events", "FROM merged")

ATHLETE_ETL_INCREMENTAL_SQL = "WITH " + ",".join(
    p.strip("\n") for p in (MERGED_CTE, _RAW_FROM_MERGED, BLOCKS["fills"], BLOCKS["clean"], BLOCKS["repaired"],
                            BLOCKS["medals"], BLOCKS["region"], BLOCKS["integrated"])
) + "\nSELECT * FROM enriched"
