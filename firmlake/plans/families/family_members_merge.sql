SELECT global_duns, duns, ref_date, entry.primaryName AS primary_name, hierarchy_level, parent_duns
FROM current_members
