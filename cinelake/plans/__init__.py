"""The jobs: each module holds pure DataFrame functions, the ``run_*`` jobs
that apply them to a folder of raw tables, and reference SQL for checking."""
