"""Jobs over employee records delivered as JSON lines.

Lines are parsed once into Spark's ``VARIANT`` type, which keeps each value's
JSON type. That lets a job insist on a JSON number where a number is declared
(a quoted ``"1200.50"`` is rejected, not silently converted), tell an absent
field from an explicit ``null``, and quarantine lines that are not one JSON
object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scan import Scan, ordered_scan
from eventide.sources.feeds import read_table

# Declared employee schema: field, Spark type and the JSON kind it must have.
STAFF_SCHEMA = [
    ("empno", "bigint", "integer"),
    ("ename", "string", "string"),
    ("job", "string", "string"),
    ("mgr", "bigint", "integer"),
    ("hiredate", "bigint", "integer"),
    ("sal", "decimal(10,2)", "number"),
    ("comm", "decimal(10,2)", "number"),
    ("deptno", "bigint", "integer"),
]


def _json_type(v: Column, field: str) -> Column:
    """Type name of ``field`` in a VARIANT object (``VOID`` for JSON null, null when absent)."""
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def _fits(t: Column, want: str) -> Column:
    """Whether a field of type name ``t`` fits the JSON kind ``want`` (absent and null fit)."""
    ok = t.isNull() | (t == "VOID")
    if want == "integer":
        return ok | (t == "BIGINT")
    if want == "number":
        return ok | (t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL")
    return ok | (t == "STRING")


def _present(t: Column) -> Column:
    return t.isNotNull() & (t != "VOID")


def parse_staff(lines: DataFrame) -> DataFrame:
    """Every line with its typed fields and ``reason`` (null when the line fits the schema)."""
    v = F.try_parse_json(F.col("line"))
    # every value's JSON type is worked out once per line
    d = lines.select("line", v.alias("_v")).select(
        "line", "_v", F.schema_of_variant(F.col("_v")).alias("_t"),
        *[_json_type(F.col("_v"), f).alias(f"_t_{f}") for f, _, _ in STAFF_SCHEMA])
    reason = F.when(F.col("_v").isNull() | ~F.col("_t").startswith("OBJECT"),
                    F.lit("not_json_object"))
    reason = reason.when(~_present(F.col("_t_empno")), F.lit("missing_empno"))
    typed = {f: F.try_variant_get(F.col("_v"), f"$.{f}", t) for f, t, _ in STAFF_SCHEMA}
    for f, _, want in STAFF_SCHEMA:
        # a value of the right kind may still be too large for the column
        lost = _present(F.col(f"_t_{f}")) & typed[f].isNull()
        reason = reason.when(~_fits(F.col(f"_t_{f}"), want) | lost, F.lit(f"bad_{f}"))
    cols = [c.alias(f) for f, c in typed.items()]
    return d.select("line", *cols, reason.alias("reason"))


def staff_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid employee rows of ``{data_dir}/staff_json.parquet`` (repeated lines repeat)."""
    p = parse_staff(read_table(spark, data_dir, "staff_json"))
    return p.where(F.col("reason").isNull()).drop("reason")


# Expected-result SQL: the lines that fit the employee schema, as typed rows.
STAFF_CTES = """
sj AS (SELECT line FROM staff_json WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
st AS (SELECT line,
         json_type(line, '$.empno') AS t_empno, json_type(line, '$.ename') AS t_ename,
         json_type(line, '$.job') AS t_job, json_type(line, '$.mgr') AS t_mgr,
         json_type(line, '$.hiredate') AS t_hiredate, json_type(line, '$.sal') AS t_sal,
         json_type(line, '$.comm') AS t_comm, json_type(line, '$.deptno') AS t_deptno FROM sj),
staff AS (
  SELECT line,
    CAST(json_extract_string(line, '$.empno') AS BIGINT) AS empno,
    json_extract_string(line, '$.ename') AS ename, json_extract_string(line, '$.job') AS job,
    CAST(json_extract_string(line, '$.mgr') AS BIGINT) AS mgr,
    CAST(json_extract_string(line, '$.hiredate') AS BIGINT) AS hiredate,
    CAST(json_extract_string(line, '$.sal') AS DECIMAL(10,2)) AS sal,
    CAST(json_extract_string(line, '$.comm') AS DECIMAL(10,2)) AS comm,
    CAST(json_extract_string(line, '$.deptno') AS BIGINT) AS deptno
  FROM st
  WHERE t_empno IN ('BIGINT', 'UBIGINT')
    AND coalesce(t_ename, 'NULL') IN ('VARCHAR', 'NULL') AND coalesce(t_job, 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(t_mgr, 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
    AND coalesce(t_hiredate, 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
    AND coalesce(t_sal, 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
    AND coalesce(t_comm, 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
    AND coalesce(t_deptno, 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL'))
"""


def load_staff_job(spark: SparkSession, lines: DataFrame, table_path: str,
                   quarantine_path: str) -> None:
    """Write lines that fit the schema to a table and the others, with a reason, to a quarantine."""
    p = parse_staff(lines)
    p.where(F.col("reason").isNull()).drop("line", "reason").write.mode("append").parquet(table_path)
    (p.where(F.col("reason").isNotNull()).select("line", "reason")
     .write.mode("append").parquet(quarantine_path))


def staff_json_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the employee lines into a fresh table and read the table back."""
    from eventide.session import work_dir
    d = work_dir(spark, "staff-load")
    load_staff_job(spark, read_table(spark, data_dir, "staff_json"), f"{d}/staff", f"{d}/quarantine")
    return spark.read.parquet(f"{d}/staff")


STAFF_JSON_LOAD_JOB_SQL = "WITH " + STAFF_CTES + """
SELECT empno, ename, job, mgr, hiredate, sal, comm, deptno FROM staff
"""


def staff_pay(lines: DataFrame) -> DataFrame:
    """``deptno, sal`` of every distinct employee line.

    A line counts when ``empno`` is an integer, ``sal`` a JSON number or null and
    ``deptno`` an integer, null or absent; other fields are not checked.
    """
    d = lines.select("line").distinct().select(F.try_parse_json(F.col("line")).alias("_v")).select(
        "_v", F.schema_of_variant(F.col("_v")).alias("_t"),
        *[_json_type(F.col("_v"), f).alias(f"_t_{f}") for f in ("empno", "sal", "deptno")])
    ok = (F.col("_t").startswith("OBJECT") & (F.col("_t_empno") == "BIGINT")
          & _fits(F.col("_t_sal"), "number") & _fits(F.col("_t_deptno"), "integer"))
    return d.where(ok).select(
        F.try_variant_get(F.col("_v"), "$.deptno", "bigint").alias("deptno"),
        F.try_variant_get(F.col("_v"), "$.sal", "decimal(20,2)").alias("sal"))


STAFF_PAY_SQL = """
SELECT CAST(json_extract_string(line, '$.deptno') AS BIGINT) AS deptno, CAST(json_extract_string(line, '$.sal') AS DECIMAL(20,2)) AS sal
FROM (SELECT DISTINCT line FROM staff_json WHERE json_valid(line))
WHERE json_type(line) = 'OBJECT' AND json_type(line, '$.empno') IN ('BIGINT', 'UBIGINT')
  AND coalesce(json_type(line, '$.sal'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
  AND coalesce(json_type(line, '$.deptno'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
"""


def salary_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total salary and head count per department over the distinct employee lines."""
    return staff_pay(read_table(spark, data_dir, "staff_json")).groupBy("deptno").agg(
        F.sum("sal").cast("decimal(20,2)").alias("total_sal"), F.count(F.lit(1)).alias("n_staff"))


SALARY_BY_DEPARTMENT_SQL = "WITH v AS (" + STAFF_PAY_SQL + """)
SELECT deptno, CAST(sum(sal) AS DECIMAL(20,2)) AS total_sal, count(*) AS n_staff
FROM v GROUP BY 1
"""


def pattern_group_repeat(spark: SparkSession, data_dir: str, dept: int = 20,
                         sal_above: float = 1000.0) -> DataFrame:
    """Over the employee records in ``empno`` order: two records of department
    ``dept`` (consecutive among that department's records), then immediately a
    nested group of a record with salary above ``sal_above``, repeated twice.

    Each match is one row: ``dept_empnos`` (the two department records) and
    ``rich_empnos`` (the two records that follow them). The sequence has no key,
    so it runs on the unkeyed ordered scan.
    """
    s = staff_rows(spark, data_dir).select("empno", "deptno", "sal", "line")
    in_dept = F.col("deptno") == dept
    s = s.withColumn("_d_emp", F.when(in_dept, F.col("empno")))
    s1 = ordered_scan(s, [], ["empno", "line"], [Scan("_prev_d", "last_nonnull_excl", "_d_emp")])
    s1 = s1.withColumns({"_rich": F.when(F.col("sal") > sal_above, 1).otherwise(0),
                         "_is_d": F.when(in_dept, 1).otherwise(0)})
    s2 = ordered_scan(s1, [], ["empno", "line"],
                      [Scan("_r1", "lag", "_rich", k=1), Scan("_r2", "lag", "_rich", k=2),
                       Scan("_e1", "lag", "empno", k=1), Scan("_e2", "lag", "empno", k=2),
                       Scan("_d2", "lag", "_is_d", k=2), Scan("_p2", "lag", "_prev_d", k=2)])
    hit = ((F.col("_rich") == 1) & (F.col("_r1") == 1) & (F.col("_d2") == 1)
           & F.col("_p2").isNotNull())
    return s2.where(hit).select(F.array("_p2", "_e2").alias("dept_empnos"),
                                F.array("_e1", "empno").alias("rich_empnos"))


def department_payroll_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write head count and payroll per department, current or not, and read them back.

    The current departments are those that the change records leave behind. Staff is
    summed up per department first; people without a current department stay.
    """
    from eventide.plans.tables import apply_changes
    from eventide.session import work_dir
    out = work_dir(spark, "payroll") + "/departments"
    changes = read_table(spark, data_dir, "dept_changes").dropDuplicates(["seq"])
    current = apply_changes(None, changes).where("NOT deleted AND deptno IS NOT NULL").select(
        F.col("deptno").cast("bigint").alias("current_no"), "dname", "loc")
    pay = salary_by_department(spark, data_dir)
    (pay.join(current, F.col("deptno") == F.col("current_no"), "full")
     .select(F.coalesce("deptno", "current_no").alias("deptno"), F.col("current_no").isNotNull().alias("is_current"),
             "dname", "loc", F.coalesce("n_staff", F.lit(0)).cast("bigint").alias("n_staff"), "total_sal")
     .write.parquet(out))
    return spark.read.parquet(out)


DEPARTMENT_PAYROLL_JOB_SQL = "WITH pay AS (" + SALARY_BY_DEPARTMENT_SQL + """),
c AS (SELECT DISTINCT ON (seq) * FROM dept_changes WHERE op IN ('+I', '+U', '-D')),
l AS (SELECT deptno, max({'s': seq, 'op': op, 'd': dname, 'l': loc}) AS b FROM c GROUP BY 1),
cur AS (SELECT deptno, b.d AS dname, b.l AS loc FROM l WHERE b.op <> '-D')
SELECT CAST(coalesce(pay.deptno, cur.deptno) AS BIGINT) AS deptno, cur.deptno IS NOT NULL AS is_current,
       dname, loc, coalesce(n_staff, 0) AS n_staff, total_sal
FROM pay FULL JOIN cur ON pay.deptno = cur.deptno
"""


def staff_reporting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who heads every employee's chain of managers, and how many steps up.

    ``status`` is ``top`` (the chain ends at someone without a manager), ``missing``
    (at someone whose manager is no employee) or ``loop``.
    """
    lines = read_table(spark, data_dir, "staff_json").select("line").distinct()
    d = lines.select(F.try_parse_json(F.col("line")).alias("_v")).select(
        "_v", F.schema_of_variant(F.col("_v")).alias("_t"),
        *[_json_type(F.col("_v"), f).alias(f"_t_{f}") for f in ("empno", "mgr")])
    ok = F.col("_t").startswith("OBJECT") & (F.col("_t_empno") == "BIGINT") & _fits(F.col("_t_mgr"), "integer")
    return chain_heads(d.where(ok).select(
        F.try_variant_get(F.col("_v"), "$.empno", "bigint").alias("empno"),
        F.try_variant_get(F.col("_v"), "$.mgr", "bigint").alias("mgr")))


def chain_heads(managers: DataFrame) -> DataFrame:
    """Follow ``(empno, mgr)`` to the end of every chain: ``empno, status, head, depth``.

    Every pass replaces the employee each one points at by whoever that one points
    at, so a chain of n steps takes log2(n) passes, each a join stored as a table. A
    pass that ends no chain leaves only those that run into a loop.
    """
    from eventide.session import work_dir
    spark = managers.sparkSession
    folder = work_dir(spark, "chains")
    staff = managers.groupBy("empno").agg(F.min("mgr").alias("mgr"))
    known = staff.select(F.col("empno").alias("boss"))
    end = F.when(F.col("mgr").isNull(), "top").when(F.col("boss").isNull(), "missing")
    step = staff.join(known, F.col("mgr") == F.col("boss"), "left").select(
        "empno", end.alias("status"), F.when(end.isNull(), F.col("mgr")).otherwise(F.col("empno")).alias("head"),
        F.when(end.isNull(), 1).otherwise(0).cast("bigint").alias("depth"))
    passes, open_before = 0, None
    while True:
        path = f"{folder}/pass-{passes}"
        step.write.parquet(path)
        now = spark.read.parquet(path)
        still_open = now.where("status IS NULL").count()
        if still_open in (0, open_before):
            done = F.col("status").isNotNull()
            return now.select("empno", F.coalesce("status", F.lit("loop")).alias("status"),
                              F.when(done, F.col("head")).alias("head"), F.when(done, F.col("depth")).cast("int").alias("depth"))
        passes, open_before = passes + 1, still_open
        ahead = now.select(F.col("empno").alias("at"), F.col("status").alias("status_2"),
                           F.col("head").alias("head_2"), F.col("depth").alias("depth_2"))
        going = now.where("status IS NULL").join(ahead, F.col("head") == F.col("at")).select(
            "empno", F.col("status_2").alias("status"), F.col("head_2").alias("head"), (F.col("depth") + F.col("depth_2")).alias("depth"))
        step = now.where("status IS NOT NULL").unionByName(going)


STAFF_REPORTING_LINES_SQL = """
WITH RECURSIVE j AS (SELECT DISTINCT line FROM staff_json WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
e AS (SELECT CAST(json_extract_string(line, '$.empno') AS BIGINT) AS empno,
             min(CAST(json_extract_string(line, '$.mgr') AS BIGINT)) AS mgr
      FROM j WHERE json_type(line, '$.empno') IN ('BIGINT', 'UBIGINT')
        AND coalesce(json_type(line, '$.mgr'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL') GROUP BY 1),
w AS (SELECT empno, empno AS head, mgr, 0 AS depth FROM e
      UNION ALL
      SELECT w.empno, e.empno, e.mgr, w.depth + 1 FROM w JOIN e ON w.mgr = e.empno
      WHERE w.depth <= (SELECT count(*) FROM e)),
f AS (SELECT empno, head, depth, CASE WHEN mgr IS NULL THEN 'top' ELSE 'missing' END AS status
      FROM w WHERE mgr IS NULL OR mgr NOT IN (SELECT empno FROM e))
SELECT e.empno, coalesce(status, 'loop') AS status, head, depth FROM e LEFT JOIN f USING (empno)
"""
