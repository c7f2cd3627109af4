"""Declared schemas of the five raw tables and the shapes the library produces.

Schemas are always declared, never inferred, so that a file with a missing or retyped
column fails loudly at the scan instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# archived_jobs: the 113-column job extract, lower-cased, in source order.
ARCHIVED_JOBS_DDL = (
    "job_id bigint, jobdefinitionid bigint, schedulerid string, pilotid string, creationtime string, "
    "creationhost string, modificationtime string, modificationhost string, swrelease string, "
    "transformation string, homepackage string, prodserieslabel string, prodsourcelabel string, "
    "produserid string, assignedpriority bigint, currentpriority bigint, attemptnr int, maxattempt int, "
    "jobstatus string, jobname string, maxcpucount bigint, maxcpuunit string, maxdiskcount bigint, "
    "maxdiskunit string, ipconnectivity string, minramcount bigint, minramunit string, starttime string, "
    "endtime string, cpuconsumptiontime bigint, cpuconsumptionunit string, commandtopilot string, "
    "transexitcode string, piloterrorcode int, piloterrordiag string, exeerrorcode int, exeerrordiag string, "
    "superrorcode int, superrordiag string, ddmerrorcode int, ddmerrordiag string, brokerageerrorcode int, "
    "brokerageerrordiag string, jobdispatchererrorcode int, jobdispatchererrordiag string, "
    "taskbuffererrorcode int, taskbuffererrordiag string, computingsite string, computingelement string, "
    "proddblock string, dispatchdblock string, destinationdblock string, destinationse string, nevents bigint, "
    "grid string, cloud string, cpuconversion string, sourcesite string, destinationsite string, "
    "transfertype string, taskid bigint, cmtconfig string, statechangetime string, proddbupdatetime string, "
    "lockedby string, relocationflag int, jobexecutionid bigint, vo string, pilottiming string, "
    "workinggroup string, processingtype string, produsername string, ninputfiles int, countrygroup string, "
    "batchid string, parentid bigint, specialhandling string, jobsetid bigint, corecount int, "
    "ninputdatafiles int, inputfiletype string, inputfileproject string, inputfilebytes bigint, "
    "noutputdatafiles int, outputfilebytes bigint, jobmetrics string, workqueue_id int, task_id bigint, "
    "jobsubstatus string, actualcorecount int, reqid bigint, maxrss bigint, maxvmem bigint, maxpss bigint, "
    "avgrss bigint, avgvmem bigint, avgswap bigint, avgpss bigint, maxwalltime bigint, nucleus string, "
    "eventservice int, failedattempt int, hs06sec bigint, hs06 int, gshare string, totrchar bigint, "
    "totwchar bigint, totrbytes bigint, totwbytes bigint, raterchar bigint, ratewchar bigint, "
    "raterbytes bigint, ratewbytes bigint"
)

# job_status_log: one row per recorded state change of a job.
JOB_STATUS_LOG_DDL = (
    "job_id bigint, modificationtime string, jobstatus string, prodsourcelabel string, cloud string, "
    "computingsite string, modiftime_extended string"
)

# job_retry_links: edges from a retried job to the job that replaced it.
JOB_RETRY_LINKS_DDL = "old_job_id bigint, new_job_id bigint, relation_type string, ins_utc_tstamp timestamp"

# task_snapshots: the 78-column task extract; the 13 times are epoch milliseconds.
TASK_SNAPSHOTS_DDL = (
    "task_id bigint, taskname string, status string, username string, reqid bigint, oldstatus string, "
    "cloud string, site string, prodsourcelabel string, workinggroup string, vo string, corecount bigint, "
    "tasktype string, processingtype string, taskpriority bigint, currentpriority bigint, "
    "architecture string, transuses string, transhome string, transpath string, lockedby string, "
    "termcondition string, splitrule string, walltime bigint, walltimeunit string, outdiskcount bigint, "
    "outdiskunit string, workdiskcount bigint, workdiskunit string, ramcount bigint, ramunit string, "
    "iointensity bigint, iointensityunit string, workqueue_id int, progress int, failurerate int, "
    "errordialog string, countrygroup string, parent_tid bigint, eventservice int, ticketid string, "
    "ticketsystemtype string, superstatus string, campaign string, mergeramcount bigint, mergeramunit string, "
    "mergewalltime bigint, mergewalltimeunit string, numthrottled int, mergecorecount bigint, goal int, "
    "cputime bigint, cputimeunit string, cpuefficiency int, basewalltime bigint, amiflag_old string, "
    "amiflag int, nucleus string, baseramcount bigint, lockedtime bigint, statechangetime bigint, "
    "throttledtime bigint, assessmenttime bigint, creationdate bigint, modificationtime bigint, "
    "starttime bigint, endtime bigint, frozentime bigint, ttcrequested bigint, ttcpredicted bigint, "
    "ttcpredictiondate bigint, rescuetime bigint, requesttype string, gshare string, usejumbo string, "
    "resource_type string, diskio bigint, diskiounit string"
)

# task_output_formats: requested output formats per task, dot-separated.
TASK_OUTPUT_FORMATS_DDL = "task_id bigint, output_formats string, tstamp timestamp"

TABLE_DDL = {
    "archived_jobs": ARCHIVED_JOBS_DDL,
    "job_status_log": JOB_STATUS_LOG_DDL,
    "job_retry_links": JOB_RETRY_LINKS_DDL,
    "task_snapshots": TASK_SNAPSHOTS_DDL,
    "task_output_formats": TASK_OUTPUT_FORMATS_DDL,
}

# The 13 epoch-millisecond time columns of a task snapshot, in source order.
TASK_MILLIS_COLUMNS = [
    "lockedtime", "statechangetime", "throttledtime", "assessmenttime", "creationdate",
    "modificationtime", "starttime", "endtime", "frozentime", "ttcrequested", "ttcpredicted",
    "ttcpredictiondate", "rescuetime",
]

# The five text time columns of a job that become timestamps in the job record.
JOB_TIME_COLUMNS = ["creationtime", "modificationtime", "starttime", "endtime", "statechangetime"]

# Job states tracked in the summary and their one-letter codes, in output column order.
STATE_CODES = {
    "failed": "x", "defined": "d", "holding": "h", "merging": "m", "pending": "p",
    "running": "r", "activated": "a", "cancelled": "c", "transferring": "t", "sent": "e",
    "closed": "o", "assigned": "i", "finished": "f", "starting": "s", "waiting": "w",
}
TRACKED_STATES = list(STATE_CODES)
UNKNOWN_STATE_CODE = "?"

# Job states after which nothing more happens to a job.
FINAL_JOB_STATES = ["finished", "failed", "cancelled", "closed"]

# Columns of a per-job status summary.
DURATION_COLUMNS = [f"js_{s}" for s in TRACKED_STATES]
SUMMARY_COLUMNS = ["js_start", "js_end", "js_path", "js_first_state_time", "js_last_state_time",
                   *DURATION_COLUMNS]


def schema_of(table: str) -> StructType:
    """The declared schema of one raw table."""
    return StructType.fromDDL(TABLE_DDL[table])


def column_names(table: str) -> list[str]:
    return [f.name for f in schema_of(table).fields]
