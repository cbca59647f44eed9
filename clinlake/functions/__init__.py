"""Column-expression helpers shared by the jobs.  All are JVM-side built-ins."""

from clinlake.functions.parsing import (
    first_of,
    load_key_of_source,
    parse_calendar_date,
    parse_instant,
    ref_id,
)
from clinlake.functions.hashing import keyed_bits, keyed_uniform
from clinlake.functions.noise import gaussian_noise, laplace_noise
