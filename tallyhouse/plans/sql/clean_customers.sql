SELECT DISTINCT * FROM $project_rename QUALIFY id = min(id) OVER (PARTITION BY email)
