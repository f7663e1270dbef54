SELECT * EXCLUDE passes FROM timed_trips WHERE passes.amounts
