"""Spark jobs for an online shop's data: load messy feeds, stage and model them
into a star schema, compute KPI, cohort and funnel marts, and check them."""
