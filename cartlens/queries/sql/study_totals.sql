-- The figures of the study's summary row that do not depend on a model.
SELECT *, (SELECT count(*) FROM ${study_master_table}) AS master_rows FROM ${sales_kpis}, ${churn_summary}
