"""Property: rendering orders in the export layout and parsing the lines gives the same values."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.schemas import EXPORT_DDL
from tidewater.sources.export import EXPORT_FIELDS, WRITE_OPTIONS, parse_order_export

# Made-up email-like text for the test, including the export's delimiter and quote characters.
text = st.text(alphabet=st.sampled_from(list('ab@.|",\\ xé')), min_size=0, max_size=12)
rows = st.lists(
    st.tuples(
        st.integers(1, 10**12),
        st.one_of(st.none(), text),
        st.one_of(st.none(), st.integers(0, 2**62)),
        st.one_of(st.none(), st.integers(0, 2**31 - 1)),
        st.one_of(st.none(), st.floats(0, 1e6, allow_nan=False).map(lambda x: round(x, 2))),
        st.one_of(st.none(), st.integers(0, 100)),
        st.one_of(st.none(), text),
    ),
    min_size=1,
    max_size=8,
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows)
def test_render_then_parse(spark, rows):
    df = spark.createDataFrame(rows, EXPORT_DDL)
    lines = df.select(F.to_csv(F.struct(*EXPORT_FIELDS), WRITE_OPTIONS).alias("value"))
    got = sorted((tuple(r) for r in parse_order_export(lines).collect()), key=repr)

    def expected(r):
        # An empty string is written as an empty field, which reads back as NULL.
        return tuple(None if v == "" else v for v in r)

    assert got == sorted((expected(r) for r in rows), key=repr)
