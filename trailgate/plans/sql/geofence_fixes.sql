SELECT fix_id, project_id, inside FROM fix_inside
