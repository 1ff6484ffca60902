SELECT * FROM dim_peoples
