"""Jobs: each takes a session and the folder of hub tables and returns a DataFrame.

Jobs with a publishing step write their tables below the session's shared work
folder (see :mod:`hubcast.session`) and return what they wrote, read back.
"""
