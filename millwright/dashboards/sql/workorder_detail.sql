SELECT * FROM load_workorders WHERE PRIORITY IN ('Urgent', 'High')
