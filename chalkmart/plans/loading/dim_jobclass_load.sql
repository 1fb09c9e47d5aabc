SELECT jobclass_key, jobclass_cat, jobclass, is_all FROM job_classes
