"""Pipeline orchestration: which stages run, in what order, and how an interrupted run resumes."""
