"""Reading a DataFrame's physical plan through public SQL."""

import uuid


def plan_text(df) -> str:
    view = f"plan_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    try:
        return "\n".join(r[0] for r in df.sparkSession.sql(f"EXPLAIN FORMATTED SELECT * FROM {view}").collect())
    finally:
        df.sparkSession.catalog.dropTempView(view)
