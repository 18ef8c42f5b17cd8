-- standalone
SELECT * FROM installs WHERE app_id = 'com.example.tidewalk' AND attribution = 'Install' AND length(user_id) > 2
