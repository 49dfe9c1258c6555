"""Keep figures per city current while departments open, move and close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.tables import apply_changes
from eventide.streaming.carried import CarriedTables, run_batches
from eventide.streaming.jobs import read_folder

CHANGES_SCHEMA = "seq BIGINT, op STRING, deptno BIGINT, dname STRING, loc STRING, commit_ts TIMESTAMP"


def run_city_payroll(spark: SparkSession, source_dir: str, staff: DataFrame, checkpoint_dir: str, out_dir: str, timeout_s: float | None = None) -> None:
    """Head count, payroll and highest salary per city over a stream of department changes.

    ``staff`` has one row per person: ``deptno, sal``. A change withdraws a department's people from the
    city where it was and adds them where it is now. Salaries per city are kept as a bag, how many people
    earn each amount, so that the highest one is known again once those who earn more have left. Each batch
    writes new figures for the cities that it touches.
    """
    tables = CarriedTables(out_dir)
    people = staff.groupBy("deptno", "sal").agg(F.count("*").alias("n")).withColumnRenamed("deptno", "_deptno")

    def process(batch: DataFrame, batch_id: int) -> None:
        sp = batch.sparkSession
        old = tables.before(sp, "departments", batch_id)
        now = tables.replace(apply_changes(old, batch.dropDuplicates(["seq"])), "departments", batch_id)

        def places(departments: DataFrame, sign: int) -> DataFrame:
            return departments.where("NOT deleted").select("deptno", F.trim("loc").alias("city"), F.lit(sign).alias("sign"))

        moves = places(now, 1) if old is None else places(now, 1).unionByName(places(old, -1))
        moves = moves.join(batch.select(F.col("deptno").alias("_changed")).distinct(), F.col("deptno") == F.col("_changed"), "left_semi")
        moves = moves.groupBy("deptno", "city").agg(F.sum("sign").alias("sign")).where("sign <> 0").persist()
        # a department counts as an entry of its own beside its people
        pay = moves.join(people, F.col("deptno") == F.col("_deptno")).select("city", F.lit(False).alias("is_dept"), "sal", (F.col("sign") * F.col("n")).alias("n"))
        change = pay.unionByName(moves.select("city", F.lit(True).alias("is_dept"), F.lit(None).cast(staff.schema["sal"].dataType).alias("sal"), F.col("sign").alias("n")))
        bag = tables.before(sp, "bag", batch_id)
        change = change if bag is None else change.unionByName(bag)
        bag = tables.replace(change.groupBy("city", "is_dept", "sal").agg(F.sum("n").alias("n")).where("n <> 0"), "bag", batch_id)
        touched = moves.select(F.col("city").alias("_city")).distinct()
        figures = touched.join(bag, F.col("city").eqNullSafe(F.col("_city")), "left").groupBy(F.col("_city").alias("city")).agg(
            F.sum(F.when(F.col("is_dept"), F.col("n")).otherwise(0)).alias("n_depts"),
            F.sum(F.when(~F.col("is_dept"), F.col("n")).otherwise(0)).alias("n_staff"),
            F.sum(F.col("sal") * F.col("n")).cast("decimal(20,2)").alias("total_sal"), F.max("sal").cast("decimal(20,2)").alias("max_sal"))
        tables.write(figures, "figures", batch_id)
        moves.unpersist()

    run_batches(read_folder(spark, source_dir, CHANGES_SCHEMA), process, checkpoint_dir, timeout_s)


def read_city_payroll(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest figures of every city that has a department."""
    last = F.max_by(F.struct("n_depts", "n_staff", "total_sal", "max_sal"), "batch_id").alias("last")
    return CarriedTables(out_dir).all(spark, "figures").groupBy("city").agg(last).select("city", "last.*").where("n_depts > 0")
