"""Security reports: SSH attacks, fail2ban, sudo, OOM kills, firewall blocks.

Message patterns are applied to the stored (escaped) message text of
decoded rows. Distinct counts are computed in two levels: first a grouped
count at the finest key, then a count of those groups, so no task holds one
attacker's or one host's raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logflow.functions.text import basename
from logflow.operators.graph import connected_components
from logflow.operators.messages import decoded_ok_rows
from logflow.operators.syslog import kept_landings, parse_syslog
from logflow.plans.common import tables
from logflow.session import checkpoint_root

# sshd message patterns. Groups: user, source ip, port.
FAILED_PASSWORD = r"^Failed password for (invalid user )?(\S+) from (\S+) port (\d+)"
INVALID_USER = r"^Invalid user (\S+) from (\S+) port (\d+)"
ACCEPTED_LOGIN = r"^Accepted \S+ for (\S+) from (\S+) port (\d+)"
# sudo: user, run-as user, command (to the end of the text).
SUDO_COMMAND = r"(?s)^(\S+) : TTY=\S+ ; PWD=.*? ; USER=(\S+) ; COMMAND=(.*)$"
# Kernel OOM killer: pid, process name, total-vm in kB.
OOM_KILL = r"Out of memory: Killed process (\d+) \(([^)]*)\) total-vm:(\d+)kB"
FIREWALL_MARK = "[UFW BLOCK]"
# fail2ban's own line format, and the message of its syslog form. Groups:
# jail, action, ip.
FAIL2BAN_OWN = (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} fail2ban\.actions\s*\[\d+\]: "
                r"NOTICE\s+\[([^\]]+)\] (Ban|Unban) (\S+)\z")
FAIL2BAN_MESSAGE = r"^NOTICE\s+\[([^\]]+)\] (Ban|Unban) (\S+)\z"
# A ban or unban that fail2ban logged for SSH. Groups: action, ip.
SSHD_BAN = r"^NOTICE\s+\[sshd\] (Ban|Unban) (\S+)"
FAIL2BAN_IDENT = "fail2ban.actions"
FAIL2BAN_FILE = "fail2ban.log"


def _decoded(spark: SparkSession, data_dir: str, columns: list[str],
             where: Column | None = None) -> DataFrame:
    (messages,) = tables(spark, data_dir, "messages")
    return decoded_ok_rows(messages, columns, where=where)


def _logged(ident: str, *patterns: str) -> Column:
    """Messages of one program that match any of the patterns."""
    return (F.col("ident") == ident) & F.col("message").rlike("|".join(patterns))


def failed_logins(failed: DataFrame) -> DataFrame:
    """User, ip and day of sshd failed-password rows."""
    return failed.select(
        "msg_id", "host_key", "publish_time",
        F.regexp_extract("message", FAILED_PASSWORD, 2).alias("user"),
        F.regexp_extract("message", FAILED_PASSWORD, 3).alias("ip"),
        F.to_date(F.coalesce("time_stamp", "publish_time")).alias("day"),
    )


def failed_ssh_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed SSH password attempts per source ip and day."""
    rows = _decoded(spark, data_dir, ["host_key", "ident", "message", "time_stamp", "publish_time"],
                    _logged("sshd", FAILED_PASSWORD))
    fine = (failed_logins(rows).groupBy("ip", "day", "user", "host_key")
            .agg(F.count(F.lit(1)).alias("n")))
    return fine.groupBy("ip", "day").agg(
        F.sum("n").alias("attempts"), F.count_distinct("user").alias("users"),
        F.count_distinct("host_key").alias("hosts"))


def attacked_user_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account names SSH attackers try, with distinct sources and hosts."""
    rows = _decoded(spark, data_dir, ["host_key", "ident", "message"],
                    _logged("sshd", FAILED_PASSWORD, INVALID_USER))
    failed = F.col("message").rlike(FAILED_PASSWORD)
    attempts = rows.select(
        "host_key",
        F.when(failed, F.regexp_extract("message", FAILED_PASSWORD, 2))
        .otherwise(F.regexp_extract("message", INVALID_USER, 1)).alias("user"),
        F.when(failed, F.regexp_extract("message", FAILED_PASSWORD, 3))
        .otherwise(F.regexp_extract("message", INVALID_USER, 2)).alias("ip"),
    )
    fine = attempts.groupBy("user", "ip", "host_key").agg(F.count(F.lit(1)).alias("n"))
    return fine.groupBy("user").agg(
        F.sum("n").alias("attempts"), F.count_distinct("ip").alias("ips"),
        F.count_distinct("host_key").alias("hosts"))


def sudo_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commands run through sudo per host, invoking user and target user."""
    runs = _decoded(spark, data_dir, ["host_key", "ident", "message"], _logged("sudo", SUDO_COMMAND))
    return (runs.select(
        "host_key",
        F.regexp_extract("message", SUDO_COMMAND, 1).alias("user"),
        F.regexp_extract("message", SUDO_COMMAND, 2).alias("run_as"),
        F.regexp_extract("message", SUDO_COMMAND, 3).alias("command"))
        .groupBy("host_key", "user", "run_as", "command").agg(F.count(F.lit(1)).alias("runs")))


def oom_kills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel OOM kills per host and process, with the largest total-vm."""
    kills = _decoded(spark, data_dir, ["host_key", "ident", "message"], _logged("kernel", OOM_KILL))
    return (kills.select(
        "host_key", F.regexp_extract("message", OOM_KILL, 2).alias("process"),
        F.regexp_extract("message", OOM_KILL, 3).cast("decimal(38,0)").alias("vm"))
        .groupBy("host_key", "process")
        .agg(F.count(F.lit(1)).alias("kills"), F.max("vm").cast("long").alias("max_total_vm_kb")))


def firewall_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets blocked by host firewalls per source and destination port."""
    src_re, dpt_re = r"(?:^| )SRC=([^ ]*)", r"(?:^| )DPT=([^ ]*)"
    blocks = _decoded(
        spark, data_dir, ["host_key", "ident", "message"],
        (F.col("ident") == "kernel") & F.contains("message", F.lit(FIREWALL_MARK))
        & F.col("message").rlike(src_re) & F.col("message").rlike(r"(?:^| )DPT=\d+(?: |$)"))
    fine = (blocks.select(
        F.regexp_extract("message", src_re, 1).alias("src"),
        F.regexp_extract("message", dpt_re, 1).cast("int").alias("dpt"), "host_key")
        .groupBy("src", "dpt", "host_key").agg(F.count(F.lit(1)).alias("n")))
    return fine.groupBy("src", "dpt").agg(
        F.sum("n").alias("packets"), F.count("host_key").alias("hosts"))


def attacker_ip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """SSH attack sources grouped by the account names they share."""
    rows = _decoded(spark, data_dir, ["host_key", "ident", "message", "time_stamp", "publish_time"],
                    _logged("sshd", FAILED_PASSWORD))
    edges = failed_logins(rows).select("ip", "user").distinct()
    labels = connected_components(edges, "ip", "user")
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_ips"))
    return labels.join(sizes, "cluster").select("ip", "cluster", "cluster_ips")


def fail2ban_actions(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Ban and Unban lines of kept fail2ban.log landings, in either format."""
    kept = kept_landings(files).where(basename(F.col("path")) == FAIL2BAN_FILE).select(
        "file_id", F.col("host").alias("file_host"))
    stripped = lines.join(kept, "file_id").select(
        "file_id", "line_no", "file_host",
        F.regexp_replace("value", "\r\\z", "").alias("value"))
    own = stripped.where(F.col("value").rlike(FAIL2BAN_OWN)).select(
        "file_host",
        F.regexp_extract("value", FAIL2BAN_OWN, 1).alias("jail"),
        F.regexp_extract("value", FAIL2BAN_OWN, 2).alias("action"),
        F.regexp_extract("value", FAIL2BAN_OWN, 3).alias("ip"))
    syslog = parse_syslog(stripped, keep=["file_host"]).where(
        (F.col("ident") == FAIL2BAN_IDENT) & F.col("message").rlike(FAIL2BAN_MESSAGE)).select(
        "file_host",
        F.regexp_extract("message", FAIL2BAN_MESSAGE, 1).alias("jail"),
        F.regexp_extract("message", FAIL2BAN_MESSAGE, 2).alias("action"),
        F.regexp_extract("message", FAIL2BAN_MESSAGE, 3).alias("ip"))
    return own.unionByName(syslog)


def fail2ban_bans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bans and unbans per jail and address."""
    lines, files = tables(spark, data_dir, "log_lines", "log_files")
    return fail2ban_actions(lines, files).groupBy("jail", "ip").agg(
        F.count_if(F.col("action") == "Ban").alias("bans"),
        F.count_if(F.col("action") == "Unban").alias("unbans"))


def host_security_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: failed SSH logins from the topic and bans from its files."""
    messages, lines, files = tables(spark, data_dir, "messages", "log_lines", "log_files")
    rows = decoded_ok_rows(messages, ["host_key", "ident", "message", "time_stamp", "publish_time"],
                           where=_logged("sshd", FAILED_PASSWORD))
    failed = (failed_logins(rows).where(F.col("host_key").isNotNull())
              .groupBy(F.col("host_key").alias("host")).agg(F.count(F.lit(1)).alias("failed")))
    bans = (fail2ban_actions(lines, files).where(F.col("action") == "Ban")
            .groupBy(F.col("file_host").alias("host")).agg(F.count(F.lit(1)).alias("bans")))
    return (failed.join(bans, "host", "full")
            .select("host", F.coalesce("failed", F.lit(0)).cast("long").alias("failed"),
                    F.coalesce("bans", F.lit(0)).cast("long").alias("bans"))
            .where((F.col("failed") > 0) | (F.col("bans") > 0)))


def ssh_logins_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """SSH logins from addresses that failed anywhere in the fleet in the 24 hours before.

    Whole hours of that time count by their totals; only the two hours at its
    ends are compared attempt by attempt.
    """
    rows = _decoded(spark, data_dir, ["host_key", "ident", "message", "time_stamp", "publish_time"],
                    _logged("sshd", FAILED_PASSWORD, ACCEPTED_LOGIN))
    checkpoint_root(spark)
    rows = rows.withColumn("at", F.coalesce("time_stamp", "publish_time")).checkpoint()
    hour = F.floor(F.unix_seconds("at") / 3600)
    failures = (rows.where(F.col("message").rlike(FAILED_PASSWORD))
                .groupBy(F.regexp_extract("message", FAILED_PASSWORD, 3).alias("ip"), hour.alias("hour"),
                         F.regexp_extract("message", FAILED_PASSWORD, 2).alias("tried"), F.col("at").alias("failed_at"))
                .agg(F.count("*").alias("n")))
    hourly = failures.groupBy("ip", "hour", "tried").agg(F.sum("n").alias("n"))
    logins = rows.where(F.col("message").rlike(ACCEPTED_LOGIN)).select(
        "msg_id", F.col("at").alias("login_time"), "host_key",
        F.regexp_extract("message", ACCEPTED_LOGIN, 2).alias("ip"),
        F.regexp_extract("message", ACCEPTED_LOGIN, 1).alias("user"), hour.alias("login_hour"))

    def in_hours(*ago: int) -> DataFrame:
        hours = F.array(*[F.col("login_hour") - n for n in ago])
        return logins.withColumn("hour", F.explode(hours)).drop("login_hour")

    ends = in_hours(0, 24).join(failures, ["ip", "hour"]).where(
        "failed_at < login_time and failed_at >= login_time - interval 24 hours").drop("failed_at")
    found = in_hours(*range(1, 24)).join(hourly, ["ip", "hour"]).unionByName(ends)
    return found.groupBy("msg_id", "login_time", "host_key", "ip", "user").agg(
        F.sum("n").alias("failures"),
        F.sum(F.when(F.col("tried") == F.col("user"), F.col("n")).otherwise(0)).alias("user_failures"))


def attempts_during_bans(spark: SparkSession, data_dir: str) -> DataFrame:
    """SSH password attempts per host and address, and those made while it was banned there.

    Attempts and bans are first combined per host, address and moment; the
    last ban or unban before a moment decides over its attempts.
    """
    rows = _decoded(spark, data_dir, ["host_key", "ident", "message", "time_stamp", "publish_time"],
                    F.col("host_key").isNotNull()
                    & (_logged("sshd", FAILED_PASSWORD) | _logged(FAIL2BAN_IDENT, SSHD_BAN)))
    attempt = F.col("ident") == "sshd"
    ban = F.struct("msg_id", F.regexp_extract("message", SSHD_BAN, 1).alias("action"))
    ip = F.when(attempt, F.regexp_extract("message", FAILED_PASSWORD, 3)).otherwise(
        F.regexp_extract("message", SSHD_BAN, 2))
    moments = (rows.groupBy("host_key", ip.alias("ip"), F.coalesce("time_stamp", "publish_time").alias("at"))
               .agg(F.count_if(attempt).alias("n"), F.max(F.when(~attempt, ban))["action"].alias("action")))
    before = Window.partitionBy("host_key", "ip").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    return (moments.withColumn("state", F.last("action", ignorenulls=True).over(before))
            .groupBy("host_key", "ip")
            .agg(F.sum("n").alias("attempts"),
                 F.sum(F.when(F.col("state") == "Ban", F.col("n")).otherwise(0)).alias("banned_attempts"))
            .where("banned_attempts > 0"))
