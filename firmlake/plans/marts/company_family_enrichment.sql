SELECT company.duns, company.primary_name, global_duns, top.primary_name AS global_name, hierarchy_level,
    parent_duns, parent.primary_name AS parent_name
FROM current_companies company
LEFT JOIN current_members m ON m.duns = company.duns
LEFT JOIN current_companies top ON top.duns = global_duns
LEFT JOIN current_companies parent ON parent.duns = parent_duns
