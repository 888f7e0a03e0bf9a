"""A small sample dump whose expected tables and reports are computed by hand.

All data is synthetic, and the data quality issues are intentional.
"""

SAMPLE_DUMP = """\
# invented sample
Total items: 6

Id:   0
ASIN: X0
  discontinued product

Id:   1
ASIN: X1
  title: Rivers, Roads and "Rails"
  group: Book
  salesrank: 500
  similar: 6  X2  X3  X0  X1  X2  X9
  categories: 2
   |Books[1]|Travel[2]|General[3]
   |Books[1]|History[4]|General[5]
  reviews: total: 8  downloaded: 8  avg rating: 4
    2003-4-9  cutomer: U1  rating: 5  votes:  10  helpful:   9
    2003-4-9  customer: U2  rating: 2  votes:   8  helpful:   7
    2003-5-1  CUTOMER: U3  rating: 4  votes:   6  helpful:   6
    2003-5-2  cutomer: U4  rating: 3  votes:   5  helpful:   4
    2003-5-3  cutomer: U5  rating: 5  votes:   3  helpful:   2
    2003-5-3  cutomer: U6  rating: 1  votes:   3  helpful:   2
    2003-2-30  cutomer: U7  rating: 5  votes:   1  helpful:   1
    2003-6-1  cutomer: U8  rating: 5  votes:  -1  helpful:   0

Id:   2
ASIN: X2
  title: Maps subtitle: an atlas
  group: Book
  salesrank: 20
  similar: 0
   |Books[1]|Travel[2]
    2004-1-1  cutomer: U1  rating: 1  votes:   1  helpful:   1
    2004-1-1  cutomer: U1  rating: 1  votes:   1  helpful:   1

Id:   3
ASIN: X3
  title: Canção
  group: Music
  salesrank: -1
  similar: 1  X1
   |Music[6]
    2005-12-31  cutomer: U2  rating: 4  votes:   9  helpful:   8
  Id:   4
ASIN: X4
  title:
  group: Music
  salesrank: n/a

Id:   5
ASIN: X3
  title: Later duplicate
  group: DVD
  salesrank: 1
    2006-1-2  cutomer: U9  rating: 2  votes:   4  helpful:   4
"""


def review_line(customer="U1", day="2020-1-2", rating=5, votes=1, helpful=1):
    return (
        f"{day} cutomer: {customer} rating: {rating} votes: {votes} helpful: {helpful}"
    )


def dump_lines(**files):
    """Return rows for a ``dump_lines`` table from each file's text."""
    return [
        (name, line_number, line)
        for name, text in files.items()
        for line_number, line in enumerate(text.split("\n"), start=1)
    ]


def write_dumps(folder, **files):
    """Write each text to a file named after its keyword and return the folder path."""
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)
